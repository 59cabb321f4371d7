"""What reaches the driver does not grow with the number of partitions."""

import subprocess
import sys
from pathlib import Path

import pytest

from cambio.operators.sampling import bounded_sample

SCRIPT = """
import sys
from pyspark.sql import SparkSession
from cambio.operators.zorder import zorder
spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false")
         .config("spark.driver.maxResultSize", "2m").config("spark.sql.shuffle.partitions", "4").getOrCreate())
rows = spark.range(1_500_000, numPartitions=int(sys.argv[1])).selectExpr("cast(id * 7919 % 1000003 as string) a", "timestamp_seconds(id) b")
out = zorder(rows, ["a", "b"])
assert out.count() == 1_500_000
"""


@pytest.mark.parametrize("partitions", [4, 64])
def test_clustering_stays_within_a_small_result_limit(partitions):
    root = Path(__file__).resolve().parents[1]
    run = subprocess.run([sys.executable, "-c", SCRIPT, str(partitions)], cwd=root, capture_output=True, text=True, timeout=300)
    assert run.returncode == 0, run.stderr[-2000:]


def test_sample_is_spread_and_bounded(spark):
    rows = spark.range(200_000, numPartitions=16).selectExpr("id", "id % 10 as digit", "'x' as same")
    found = [r.id for r in bounded_sample(rows, 1000, ["id"]).collect()]
    assert 950 <= len(found) <= 1000 and len(set(found)) == len(found)
    assert 80_000 < sum(found) / len(found) < 120_000
    assert sorted(found) == sorted(r.id for r in bounded_sample(rows.repartition(3), 1000, ["id"]).collect())
    assert bounded_sample(rows, 1000, ["same"]).count() == 1
    assert bounded_sample(rows.limit(0), 10, ["id"]).count() == 0
