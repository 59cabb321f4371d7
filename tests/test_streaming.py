"""Streams over split inputs equal the batch jobs, also after a stop and resume."""

import glob
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cambio import jobs
from cambio.schemas import CANDLE_PAGES, EXCHANGE_TXNS
from cambio.streaming.candles import run_candle_ingest
from cambio.streaming.daily_volume import changed_choices, run_daily_volume, signed_rows
from cambio.streaming.valuation import run_valuation


def bag(df):
    return Counter(map(tuple, df.collect()))


def split_into_files(spark, src, schema, folder, prefix, parts):
    df = spark.read.schema(schema).parquet(src)
    for i in range(parts):
        part_dir = f"{folder}/_{prefix}{i}"
        df.filter(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == i).coalesce(1).write.mode("overwrite").parquet(part_dir)
        shutil.copyfile(sorted(glob.glob(f"{part_dir}/part-*.parquet"))[0], f"{folder}/{prefix}{i}.parquet")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory, odd_tables):
    folder = str(tmp_path_factory.mktemp("stream_tables"))
    for name in ["user_extracts", "exchange_txns", "rate_candles", "candle_pages", "pair_listings"]:
        shutil.copyfile(f"{odd_tables}/{name}.parquet", f"{folder}/{name}.parquet")
    split_into_files(spark, f"{odd_tables}/exchange_txns.parquet", EXCHANGE_TXNS, folder, "txnpart", 4)
    split_into_files(spark, f"{odd_tables}/candle_pages.parquet", CANDLE_PAGES, folder, "pagepart", 3)
    return folder


def test_valuation_stream_with_resume(spark, tables, tmp_path):
    out = str(tmp_path)
    staged = f"{out}/landing"
    import os

    os.makedirs(staged)
    for i in range(2):
        shutil.copyfile(f"{tables}/txnpart{i}.parquet", f"{staged}/txnpart{i}.parquet")
    args = dict(max_files_per_trigger=1, glob="txnpart*.parquet")
    # The landing folder receives two files, the stream stops, two more arrive, and it resumes.
    for name in ["user_extracts", "rate_candles"]:
        shutil.copyfile(f"{tables}/{name}.parquet", f"{staged}/{name}.parquet")
    run_valuation(spark, staged, f"{out}/sink", f"{out}/ckpt", **args)
    for i in range(2, 4):
        shutil.copyfile(f"{tables}/txnpart{i}.parquet", f"{staged}/txnpart{i}.parquet")
    result = run_valuation(spark, staged, f"{out}/sink", f"{out}/ckpt", **args)
    assert bag(result) == bag(jobs.value_transactions(spark, tables))
    again = run_valuation(spark, staged, f"{out}/sink", f"{out}/ckpt", **args)
    assert bag(again) == bag(result)


def test_daily_volume_stream_equals_batch(spark, tables, tmp_path):
    result = run_daily_volume(spark, tables, str(tmp_path / "state"), max_files_per_trigger=1, glob="txnpart*.parquet")
    assert bag(result) == bag(jobs.daily_pair_volume(spark, tables))


def test_a_better_candidate_takes_the_old_one_back(spark):
    choice = "struct<range_order:long,status:string,usd:decimal(38,6),day:date,src:string,dst:string>"
    rows = lambda *r: spark.createDataFrame([(i, (o, s, None, None, None, None)) for i, o, s in r], f"txn_id string, choice {choice}")
    changed = changed_choices(rows(("a", -1, "pending"), ("b", -1, "completed"), ("c", 0, None)), rows(("a", -2, "x"), ("a", -1, "x"), ("b", -1, "pending"), ("d", 0, "x")))
    assert "Python" not in changed._jdf.queryExecution().sparkPlan().toString()
    signed = Counter((r.sign, r.range_order, r.status) for r in signed_rows(changed).collect())
    assert signed == Counter([(-1, -1, "pending"), (1, -2, "x"), (1, 0, "x")])


def test_candle_stream_equals_stitch(spark, tables, tmp_path):
    result = run_candle_ingest(spark, tables, str(tmp_path / "state"), max_files_per_trigger=1, glob="pagepart*.parquet")
    assert bag(result) == bag(jobs.stitch_pages(spark, tables))
