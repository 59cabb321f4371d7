"""Type-2 history of a keyed extract (slowly changing dimension).

An extract is a full copy of a source table taken at ``load_at``.  A key gains
a version when it first appears (or returns after a deletion) and whenever its
``updated_at`` advances; the open version of a key missing from a load is
closed at that load's time.  Invalid keys (blank, missing required values, or
several different rows in one load) are set aside and keep their state.

Two equivalent ways to build the history are offered:

* ``scd2_apply`` advances a persisted snapshot by one load (the daily run);
* ``scd2_rebuild`` derives the whole history of many loads in one pass of
  window functions (a backfill from the archive of extracts).

Snapshot columns are the extract's columns followed by ``scd_id``,
``scd_updated_at``, ``scd_valid_from`` and ``scd_valid_to`` (null while open).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cambio.functions.text import strip_spaces

VERSION_COLUMNS = ["scd_id", "scd_updated_at", "scd_valid_from", "scd_valid_to"]


def version_id(key: Column, updated_at: Column, created_by: Column) -> Column:
    """Identifier of a version: key and change time, plus the load that made it.

    The load separates a returning key whose change time repeats.
    """
    fmt = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    return F.md5(F.concat_ws("|", key, F.date_format(updated_at, fmt), F.date_format(created_by, fmt)))


def validate_extract(
    extract: DataFrame,
    key: str = "user_id",
    updated_at: str = "updated_at",
    required: Mapping[str, str] | None = None,
    load_col: str = "load_at",
) -> DataFrame:
    """Classify every key of every load.

    The key is trimmed of spaces and rows that are then identical count once.
    Returns those distinct rows with ``_valid`` (the key is usable in that
    load) and ``reason`` (why not: ``blank_key``, ``null_<updated_at>`` style
    reasons from ``required``, or ``conflicting_duplicate``).  Copies are
    removed by an aggregate that runs partially before its shuffle, so a row
    repeated very many times never crowds one task; the per-key checks then
    need one shuffle of distinct rows on ``(load, key)``.
    """
    if required is None:
        required = {"kyc_level": "null_level"}
    cols = [c for c in extract.columns if c not in (load_col, key)]
    rows = extract.select(load_col, strip_spaces(key).alias(key), *cols)
    distinct = rows.dropDuplicates([load_col, key, *cols])
    per_key = Window.partitionBy(load_col, key)
    row_bad = (F.col(key) == "") | F.col(updated_at).isNull()
    reason = F.when(F.col(key) == "", "blank_key").when(F.col(updated_at).isNull(), f"null_{updated_at}")
    for c, why in required.items():
        row_bad = row_bad | F.col(c).isNull()
        reason = reason.when(F.col(c).isNull(), why)
    reason = reason.otherwise("conflicting_duplicate")
    return (
        distinct.withColumn("_rows", F.count(F.lit(1)).over(per_key))
        .withColumn("_bad", F.max(row_bad.cast("int")).over(per_key))
        .withColumn("_valid", (F.col("_rows") == 1) & (F.col("_bad") == 0))
        .withColumn("reason", F.when(~F.col("_valid"), reason))
        .drop("_rows", "_bad")
    )


def quarantined(classified: DataFrame) -> DataFrame:
    """Distinct rows of the invalid keys of each load, with the reason."""
    return classified.filter(~F.col("_valid")).drop("_valid")


def keys_per_load(classified: DataFrame, key: str = "user_id", load_col: str = "load_at") -> DataFrame:
    """One row per key present in a load: its valid row, or null values when invalid.

    A valid key has exactly one row; the rows of an invalid key all project to
    the same nulls, so one de-duplication on (load, key) suffices.  The input
    is already partitioned on (load, key), so this adds no shuffle.
    """
    value_cols = [c for c in classified.columns if c not in (load_col, key, "_valid", "reason")]
    kept = [F.when(F.col("_valid"), F.col(c)).alias(c) for c in value_cols]
    return classified.select(load_col, key, "_valid", *kept).dropDuplicates([load_col, key])


def _snapshot_row(value_cols: Sequence[str], side: str, key: str, updated_at: str, valid_to: Column, created_by: Column | None):
    """Struct of one snapshot row taken from join side ``side``."""

    def c(name: str) -> Column:
        return F.col(f"{side}.{name}")

    fields = [c(key).alias(key)] + [c(v).alias(v) for v in value_cols]
    if created_by is None:
        fields += [c("scd_id").alias("scd_id"), c("scd_updated_at").alias("scd_updated_at"), c("scd_valid_from").alias("scd_valid_from")]
    else:
        fields += [
            version_id(c(key), c(updated_at), created_by).alias("scd_id"),
            c(updated_at).alias("scd_updated_at"),
            c(updated_at).alias("scd_valid_from"),
        ]
    fields.append(valid_to.cast("timestamp").alias("scd_valid_to"))
    return F.struct(*fields)


def _advance(previous: DataFrame, load: DataFrame, run_at: Column, key: str, updated_at: str, invalidate_deletes: bool) -> DataFrame:
    """Open versions joined to one load; every output row carries ``change``.

    ``change`` is null for an untouched open version, ``close`` for a version
    the load ends and ``insert`` for a version it adds.  One full outer join
    on the key yields all three.
    """
    value_cols = [c for c in previous.columns if c not in (key, *VERSION_COLUMNS)]
    open_ = previous.filter(F.col("scd_valid_to").isNull()).alias("o")
    new = load.alias("n")
    joined = open_.join(new, F.col(f"o.{key}") == F.col(f"n.{key}"), "full_outer")
    has_open = F.col(f"o.{key}").isNotNull()
    present = F.col(f"n.{key}").isNotNull()
    valid = present & F.col("n._valid")
    advanced = valid & has_open & (F.col(f"n.{updated_at}") > F.col(f"o.{updated_at}"))
    inserted = valid & (~has_open | advanced)
    deleted = has_open & ~present if invalidate_deletes else F.lit(False)
    close_at = F.when(advanced, F.col(f"n.{updated_at}")).when(deleted, run_at)
    old = F.when(
        has_open,
        F.struct(
            _snapshot_row(value_cols, "o", key, updated_at, close_at, None).alias("row"),
            F.when(close_at.isNotNull(), F.lit("close")).alias("change"),
        ),
    )
    added = F.when(
        inserted,
        F.struct(
            _snapshot_row(value_cols, "n", key, updated_at, F.lit(None), run_at).alias("row"),
            F.lit("insert").alias("change"),
        ),
    )
    out = joined.select(F.explode(F.filter(F.array(old, added), lambda x: x.isNotNull())).alias("x"))
    return out.select("x.row.*", "x.change")


def scd2_apply(
    previous: DataFrame,
    load: DataFrame,
    run_at,
    key: str = "user_id",
    updated_at: str = "updated_at",
    invalidate_deletes: bool = True,
) -> DataFrame:
    """The snapshot after applying one load.

    ``load`` has one row per key present in the load (``keys_per_load``
    restricted to it); ``run_at`` is the load's time.  Closed versions pass
    through untouched; open ones meet the load in one full outer join.
    Applying the same load twice changes nothing.
    """
    run_at = run_at if isinstance(run_at, Column) else F.lit(run_at).cast("timestamp")
    closed = previous.filter(F.col("scd_valid_to").isNotNull())
    moved = _advance(previous, load, run_at, key, updated_at, invalidate_deletes).drop("change")
    return closed.unionByName(moved)


def advance_open(
    previous: DataFrame,
    load: DataFrame,
    run_at,
    key: str = "user_id",
    updated_at: str = "updated_at",
    invalidate_deletes: bool = True,
) -> DataFrame:
    """The open versions of ``previous`` after one load: untouched ones, the
    ones the load closes (with their end) and the ones it adds.

    Together with the already-closed versions this is ``scd2_apply``; kept
    apart, it lets a persisted snapshot append closed versions and rewrite
    only the open ones.
    """
    run_at = run_at if isinstance(run_at, Column) else F.lit(run_at).cast("timestamp")
    return _advance(previous, load, run_at, key, updated_at, invalidate_deletes).drop("change")


def scd2_changes(
    previous: DataFrame,
    load: DataFrame,
    run_at,
    key: str = "user_id",
    updated_at: str = "updated_at",
    invalidate_deletes: bool = True,
) -> DataFrame:
    """Versions one load inserts (``change = 'insert'``) and closes (``'close'``)."""
    run_at = run_at if isinstance(run_at, Column) else F.lit(run_at).cast("timestamp")
    moved = _advance(previous, load, run_at, key, updated_at, invalidate_deletes)
    return moved.filter(F.col("change").isNotNull())


def empty_snapshot(extract_like: DataFrame, key: str = "user_id", load_col: str = "load_at") -> DataFrame:
    """A snapshot with no versions, typed after ``extract_like``."""
    cols = [c for c in extract_like.columns if c not in (load_col, "_valid", "reason")]
    return extract_like.select(
        *cols,
        F.lit(None).cast("string").alias("scd_id"),
        F.lit(None).cast("timestamp").alias("scd_updated_at"),
        F.lit(None).cast("timestamp").alias("scd_valid_from"),
        F.lit(None).cast("timestamp").alias("scd_valid_to"),
    ).limit(0)


def scd2_rebuild(
    keyed: DataFrame,
    key: str = "user_id",
    updated_at: str = "updated_at",
    load_col: str = "load_at",
    loads: DataFrame | None = None,
) -> DataFrame:
    """The snapshot after applying every load of ``keyed`` in order, in one pass.

    ``keyed`` is ``keys_per_load`` over all loads.  Per key, consecutive loads
    in which it is present form a run (an absence ends it); within a run a
    valid row opens a version when it is the run's first valid row or its
    ``updated_at`` beats every earlier valid one.  A version ends at the next
    version's ``updated_at``, or at the load after its run when the run stops
    before the last load (keys missing from a load are deleted).

    Only the list of loads (one row per load) is broadcast; the versions need
    one shuffle on the key.  ``loads`` (a frame with the load column, e.g. a
    one-column scan of the raw extracts) saves deriving that list from
    ``keyed``.
    """
    value_cols = [c for c in keyed.columns if c not in (load_col, key, "_valid")]
    loads = (
        (keyed if loads is None else loads).select(load_col)
        .distinct()
        .withColumn("_load_no", F.row_number().over(Window.orderBy(load_col)))
        .withColumn("_next_load_at", F.lead(load_col).over(Window.orderBy(load_col)))
    )
    loads = F.broadcast(loads)
    by_key = Window.partitionBy(key).orderBy("_load_no")
    rows = keyed.join(loads, load_col)
    rows = rows.withColumn("_run_start", F.coalesce(F.lag("_load_no").over(by_key) + 1 != F.col("_load_no"), F.lit(True)))
    rows = rows.withColumn("_run", F.sum(F.col("_run_start").cast("int")).over(by_key.rowsBetween(Window.unboundedPreceding, 0)))
    by_run = Window.partitionBy(key, "_run").orderBy("_load_no")
    earlier = by_run.rowsBetween(Window.unboundedPreceding, -1)
    best_before = F.max(F.when(F.col("_valid"), F.col(updated_at))).over(earlier)
    rows = rows.withColumn("_opens", F.col("_valid") & (best_before.isNull() | (F.col(updated_at) > best_before)))
    run_end = Window.partitionBy(key, "_run")
    rows = rows.withColumn("_run_last", F.max("_load_no").over(run_end))
    rows = rows.withColumn("_run_end_next", F.max(F.when(F.col("_load_no") == F.col("_run_last"), F.col("_next_load_at"))).over(run_end))
    versions = rows.filter(F.col("_opens"))
    next_change = F.lead(updated_at).over(Window.partitionBy(key, "_run").orderBy("_load_no"))
    return versions.select(
        key,
        *value_cols,
        version_id(F.col(key), F.col(updated_at), F.col(load_col)).alias("scd_id"),
        F.col(updated_at).alias("scd_updated_at"),
        F.col(updated_at).alias("scd_valid_from"),
        F.coalesce(next_change, F.col("_run_end_next")).alias("scd_valid_to"),
    )


def merge_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a change set (from ``scd2_changes``) to the snapshot it was computed on.

    Closed versions replace their open originals by ``scd_id``; inserted
    versions are added.  Merging the same change set twice gives the same table.
    """
    cols = snapshot.columns
    closes = changes.filter(F.col("change") == "close").select(*cols)
    inserts = changes.filter(F.col("change") == "insert").select(*cols)
    touched = changes.select("scd_id")
    kept = snapshot.join(touched, "scd_id", "left_anti").select(*cols)
    return kept.unionByName(closes).unionByName(inserts)
