"""Stream ingestion of landed candle pages into the rate table.

Each micro-batch of landed pages is decoded and merged into a table keyed by
(symbol, open_time): a candle from a later landing, then a higher page
number, replaces the stored one, so replaying a page changes nothing and the
drained table equals the batch stitch of all pages.  The table is written as
one version per micro-batch, so a re-run batch rewrites the same version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cambio import session
from cambio.plans import rates
from cambio.schemas import CANDLE_COLUMNS
from cambio.streaming.sources import BatchVersions, run_to_end, stream_table

_KEEP = CANDLE_COLUMNS + ["page_no", "fetched_at"]


def run_candle_ingest(spark: SparkSession, tables_dir: str, folder: str, max_files_per_trigger: int | None = None,
                      glob: str | None = None) -> DataFrame:
    session.prepare(spark)
    versions = BatchVersions(spark, f"{folder}/candles")

    def merge(batch: DataFrame, batch_id: int) -> None:
        decoded = rates.decode_candles(batch)
        versions.write(_merge(versions.before(batch_id), decoded), batch_id)

    stream = stream_table(spark, tables_dir, "candle_pages", max_files_per_trigger, glob)
    run_to_end(stream.writeStream.outputMode("append").foreachBatch(merge), f"{folder}/checkpoint")
    latest = versions.latest()
    if latest is None:
        return rates.decode_candles(spark.createDataFrame([], stream.schema)).select(*CANDLE_COLUMNS)
    return latest.select(*CANDLE_COLUMNS)


def _merge(stored: DataFrame | None, decoded: DataFrame) -> DataFrame:
    """Stored candles updated with newly decoded ones; stored rows keep their
    landing time and page number so later batches compare against them."""
    both = decoded.select(*_KEEP) if stored is None else stored.select(*_KEEP).unionByName(decoded.select(*_KEEP))
    return rates.latest_candles(both)


def streaming_candle_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rate table maintained from the landed candle pages read as a stream."""
    return run_candle_ingest(spark, tables_dir, session.run_folder(spark, "streaming_candle_ingest"))
