"""Keyed upsert (merge without deletes)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``target`` with every row whose key appears in ``changes`` replaced by it.

    Keys missing from ``changes`` keep their row; nothing is deleted.  The
    changes must hold at most one row per key.  Re-applying the same changes
    gives the same table.
    """
    kept = target.join(changes.select(*keys), list(keys), "left_anti")
    return kept.unionByName(changes.select(*target.columns))
