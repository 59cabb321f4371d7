"""Results do not depend on input order or file layout; marts agree with each other."""

import glob
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cambio import jobs
from cambio.schemas import RAW_TABLES


def bag(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def reshuffled(spark, small_tables, tmp_path_factory):
    """The sample tables rewritten in another row order."""
    folder = tmp_path_factory.mktemp("reshuffled")
    for name, schema in RAW_TABLES.items():
        df = spark.read.schema(schema).parquet(f"{small_tables}/{name}.parquet")
        out = folder / f"_{name}"
        df.orderBy(F.xxhash64(*df.columns)).coalesce(1).write.parquet(str(out))
        shutil.copyfile(sorted(glob.glob(f"{out}/part-*.parquet"))[0], folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", ["kyc_snapshot_rebuild", "transaction_fact", "daily_pair_volume", "user_dimension", "stitch_pages"])
def test_input_order_does_not_matter(spark, small_tables, reshuffled, job):
    assert bag(getattr(jobs, job)(spark, reshuffled)) == bag(getattr(jobs, job)(spark, small_tables))


def test_fact_keys_unique_and_totals_agree(spark, mid_tables):
    wh = jobs.Warehouse(spark, mid_tables)
    fact = wh.fact
    assert fact.count() == fact.select("txn_id").distinct().count()
    from cambio.plans import marts

    daily = marts.daily_pair_volume(fact)
    monthly = marts.monthly_volume(fact)
    done_daily = daily.agg(F.sum("completed_transactions")).first()[0]
    done_monthly = monthly.agg(F.sum("total_transactions")).first()[0]
    assert done_daily == done_monthly
    usd_monthly = monthly.agg(F.sum("total_usd_volume")).first()[0]
    usd_fact = fact.filter("status = 'completed'").agg(F.sum("usd_value_estimated")).first()[0]
    assert usd_monthly == usd_fact


def test_one_open_version_per_key(spark, mid_tables):
    snap = jobs.kyc_snapshot_rebuild(spark, mid_tables)
    open_per_key = snap.filter(F.col("scd_valid_to").isNull()).groupBy("user_id").count()
    assert open_per_key.filter("count > 1").count() == 0
