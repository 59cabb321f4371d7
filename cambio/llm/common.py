"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cambio.session import run_folder
from cambio.sources.tables import materialize

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def persist(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and scan it back, so that later steps
    neither repeat the work above nor depend on the executor that did it."""
    return materialize(df, run_folder(df.sparkSession, name))


def few_texts_at_once(spark: SparkSession) -> SparkSession:
    """Hand texts to Python workers in small batches, since documents can be long and workers keep their memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return spark


def row_key() -> Column:
    """One key per (doc_id, text), with nulls told apart from empty texts.

    Rows with the same key are the same document delivered again.
    """
    return F.md5(
        F.concat(
            F.coalesce(F.col("doc_id").cast("string"), F.lit("-")),
            F.when(F.col("text").isNull(), F.lit("-")).otherwise(F.lit(":")),
            F.coalesce("text", F.lit("")),
        ).cast("binary")
    )


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def keep_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``row_key()`` is in column ``row_key`` of
    ``keys``, all columns unchanged; a document delivered again is kept once."""
    key = free_name(docs, "row_key")
    kept = keys.select(F.col("row_key").alias(key))
    return docs.withColumn(key, row_key()).join(kept, key, "left_semi").dropDuplicates([key]).select(*docs.columns)


class Remembered(dict):
    """What ``make`` gave for recent keys: twice ``size`` at most, the ones used last staying longest."""

    def __init__(self, make: Callable, size: int):
        super().__init__()
        self.make, self.size, self.older = make, size, {}

    def __missing__(self, key):
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        self[key] = value
        return value
