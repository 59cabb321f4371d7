"""Continuous USD valuation of arriving transactions.

Each micro-batch of raw transactions is staged and valued against the static
hourly rate table exactly as the batch job does (a stream-static join), and
appended to a Parquet sink.  The checkpoint makes the sink exactly-once, so a
restarted stream neither loses nor repeats rows; late rows are valued like
any other because valuation needs no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cambio import session
from cambio.plans import staging, valuation
from cambio.sources import tables
from cambio.streaming.sources import run_to_end, stream_table


def valued_stream(stream: DataFrame, rates: DataFrame) -> DataFrame:
    """Staged and valued transactions of a raw transaction stream."""
    return valuation.value_transactions(staging.clean_transactions(stream), rates)


def run_valuation(spark: SparkSession, tables_dir: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None,
                  glob: str | None = None) -> DataFrame:
    """Run the valuation stream until the input is drained; return the sink's rows."""
    session.prepare(spark)
    rates = valuation.usdt_rates(staging.clean_rates(tables.rate_candles(spark, tables_dir)))
    stream = stream_table(spark, tables_dir, "exchange_txns", max_files_per_trigger, glob)
    out = valued_stream(stream, rates)
    run_to_end(out.writeStream.format("parquet").outputMode("append").option("path", sink), checkpoint)
    return spark.read.schema(out.schema).parquet(sink)


def streaming_transaction_valuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value the transaction table as a stream; the drained sink's content."""
    folder = session.run_folder(spark, "streaming_transaction_valuation")
    return run_valuation(spark, tables_dir, f"{folder}/sink", f"{folder}/checkpoint")
