"""Tables as folders of part files, renamed columns, driver time zones and repeated merges."""

import os
import shutil
import subprocess
import sys
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cambio import jobs
from cambio.operators.scd2 import merge_changes
from cambio.operators.zorder import zorder
from cambio.plans.snapshots import latest_load_changes
from cambio.sources import files, tables
from cambio.streaming.daily_volume import streaming_daily_pair_volume
from cambio.streaming.valuation import streaming_transaction_valuation

ROOT = Path(__file__).resolve().parents[1]


def bag(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def in_parts(spark, small_tables, tmp_path_factory):
    """The small tables with each one as a folder of several files."""
    folder = tmp_path_factory.mktemp("parts")
    for path in Path(small_tables).glob("*.parquet"):
        if path.stem in ("user_extracts", "exchange_txns", "rate_candles", "candle_pages", "pair_listings"):
            spark.read.parquet(str(path)).repartition(3).write.parquet(str(folder / path.name))
    return str(folder)


def test_streams_read_folders_of_part_files(spark, small_tables, in_parts):
    batch = jobs.value_transactions(spark, small_tables)
    assert bag(streaming_transaction_valuation(spark, in_parts).select(*batch.columns)) == bag(batch)
    daily = jobs.daily_pair_volume(spark, small_tables)
    assert bag(streaming_daily_pair_volume(spark, in_parts).select(*daily.columns)) == bag(daily)


def test_renamed_and_swapped_columns_fail(spark, small_tables, tmp_path):
    txns = tables.exchange_txns(spark, small_tables)
    txns.withColumnRenamed("source_amount", "amount").write.parquet(str(tmp_path / "exchange_txns.parquet"))
    with pytest.raises(ValueError, match="source_amount"):
        jobs.clean_transactions(spark, str(tmp_path))
    candles = tables.rate_candles(spark, small_tables)
    swapped = [{"open": "close", "close": "open"}.get(c, c) for c in candles.columns]
    files.write_csv(candles.select(*swapped), str(tmp_path / "csv"))
    with pytest.raises(ValueError, match="open expected, close found"):
        files.read_csv(spark, str(tmp_path / "csv"), candles.schema)


SCRIPT = """
import sys
from pyspark.sql import SparkSession
from cambio import jobs
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
for job in (jobs.peg_series, jobs.kyc_snapshot, jobs.current_users_upsert):
    print("COUNT", job(spark, sys.argv[1]).count())
"""


def test_results_do_not_depend_on_the_time_zone_of_the_driver(spark, small_tables, tmp_path):
    """Two loads fall into the hour that New York has twice, and the range spans that day."""
    row = lambda load, user, level, changed: (load, user, level, "2025-10-01 00:00:00", changed)
    extracts = [
        row("2025-11-02 05:30:00", "1", 1, "2025-10-01 00:00:00"),
        row("2025-11-02 06:30:00", "1", 2, "2025-11-02 06:00:00"),
        row("2025-11-02 06:30:00", "2", 1, "2025-11-02 06:00:00"),
    ]
    schema = "load_at string, user_id string, kyc_level int, created_at string, updated_at string"
    times = {c: F.to_timestamp(c) for c in ("load_at", "created_at", "updated_at")}
    spark.createDataFrame(extracts, schema).withColumns(times).write.parquet(str(tmp_path / "user_extracts.parquet"))
    txns = spark.createDataFrame([("1", "1", "completed", "BTC", "USDT", d) for d in ("2025-11-01 10:00:00", "2025-11-03 10:00:00")],
                                 "txn_id string, user_id string, status string, source_currency string, destination_currency string, created_at string")
    amount = F.lit(1).cast("decimal(38,10)")
    txns.withColumns({"created_at": F.to_timestamp("created_at"), "source_amount": amount, "destination_amount": amount}).write.parquet(
        str(tmp_path / "exchange_txns.parquet")
    )
    for name in ("pair_listings", "candle_pages"):
        shutil.copyfile(f"{small_tables}/{name}.parquet", tmp_path / f"{name}.parquet")
    env = os.environ | {"TZ": "America/New_York", "PYTHONPATH": str(ROOT)}
    env.pop("PYSPARK_GATEWAY_PORT", None)
    out = subprocess.run([sys.executable, "-c", SCRIPT, str(tmp_path)], env=env, capture_output=True, text=True, timeout=300)
    assert [int(x.split()[1]) for x in out.stdout.splitlines() if "COUNT" in x] == [72, 3, 2], out.stderr[-2000:]


def test_merging_a_change_set_twice_changes_nothing(spark, small_tables):
    before, changes = latest_load_changes(tables.user_extracts(spark, small_tables))
    merged = merge_changes(before, changes)
    assert bag(merge_changes(merged, changes)) == bag(merged)
    assert bag(merged) == bag(jobs.kyc_snapshot_rebuild(spark, small_tables).select(*merged.columns))


def test_zorder_clusters_ids_with_a_common_beginning(spark):
    rows = spark.range(20_000).select(
        F.when(F.col("id") % 10 == 0, F.lit(7)).otherwise(F.col("id") * 7919 % 1000).alias("n"), (F.col("id") * 104_729 % 20_000).alias("at")
    )
    named = rows.withColumn("user", F.format_string("user-%08d", "n"))
    users = {}
    for col in ("n", "user"):
        parts = zorder(named, [col, "at"], files=16).withColumn("part", F.spark_partition_id())
        users[col] = parts.groupBy("part").agg(F.countDistinct(col).alias("n")).agg(F.avg("n")).first()[0]
        assert parts.filter("n = 7").select("part").distinct().count() >= 3
        assert parts.groupBy("part").count().agg(F.max("count")).first()[0] < 3 * 20_000 / 16
    assert users["user"] < 1.1 * users["n"] < 500


def test_small_marts_match_loops_over_the_fact(spark, odd_tables):
    fact = jobs.transaction_fact(spark, odd_tables).collect()
    levels, quarters = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0])
    for r in fact:
        if r.status == "completed":
            day = r.created_at
            for cell in (levels[day.strftime("%Y-%m"), r.historical_kyc_level], quarters[day.year, (day.month + 2) // 3, r.source_currency, r.destination_currency]):
                cell[0] += 1
                cell[1] += r.usd_value_estimated or 0
    for job, want in ((jobs.volume_by_kyc_level, levels), (jobs.quarterly_pair_volume, quarters)):
        found = job(spark, odd_tables)
        volume = next(c for c in found.columns if "usd" in c or "volume" in c)
        assert found.count() == len(want)
        assert sum(r[volume] or 0 for r in found.collect()) == sum(v for _, v in want.values())
    valued = jobs.value_transactions(spark, odd_tables).collect()
    coverage = jobs.valuation_coverage_daily(spark, odd_tables).collect()
    by_method = Counter((r.created_at.date(), r.usd_calculation_method) for r in valued if r.created_at)
    assert len(coverage) >= len({d for d, _ in by_method}) > 0
