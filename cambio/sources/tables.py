"""Scans of the raw warehouse tables and of published layer tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cambio.schemas import RAW_TABLES


def check_columns(spark: SparkSession, path: str, name: str) -> None:
    """Fail if the files at ``path`` lack a declared column of raw table ``name``,
    which a scan with a declared schema would read as null."""
    missing = sorted(set(RAW_TABLES[name].fieldNames()) - set(spark.read.parquet(path).columns))
    if missing:
        raise ValueError(f"table {name} at {path} has no column {', '.join(missing)}")


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan raw table ``name`` (Parquet) under ``tables_dir`` with its declared schema.

    A missing column fails at once, a type that differs from the declaration
    fails the scan.  Filters and column selections applied later are pushed into
    the Parquet reader.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    check_columns(spark, path, name)
    return spark.read.schema(RAW_TABLES[name]).parquet(path)


def user_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, tables_dir, "user_extracts")


def exchange_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, tables_dir, "exchange_txns")


def rate_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, tables_dir, "rate_candles")


def candle_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, tables_dir, "candle_pages")


def pair_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, tables_dir, "pair_listings")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, keep_others: bool = True) -> None:
    """Replace the Parquet table at ``path``.

    With ``partition_by`` the table gets one folder per value and only the
    partitions present in ``df`` are replaced (dynamic partition overwrite),
    unless ``keep_others`` is false.
    Rows are first rebalanced on the partition columns: each task writes a
    few folders instead of a file into every folder, and adaptive execution
    splits a crowded folder across tasks and merges small ones, without a
    sampling pass over the input.  Large tables are written to be read back a
    few times, so they are packed tightly.
    """
    writer = df
    if partition_by:
        writer = df.hint("rebalance", *partition_by)
    writer = writer.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic" if keep_others else "static").partitionBy(*partition_by)
    writer.parquet(path)


def _located(spark: SparkSession, path: str):
    """File system and path object of ``path``, on whatever storage it is."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at


def exists(spark: SparkSession, path: str) -> bool:
    storage, at = _located(spark, path)
    return storage.exists(at)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself has made."""
    storage, at = _located(spark, path)
    storage.delete(at, True)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` once and scan it back, cutting the lineage of everything above."""
    write_table(df, path, partition_by, keep_others=False)
    out = df.sparkSession.read.parquet(path)
    return out.select(*df.columns)
