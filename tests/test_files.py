"""File sinks and sources round trip exactly."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql.types import DecimalType, IntegerType, StringType, StructField, StructType, TimestampType

from cambio.schemas import RATE_CANDLES
from cambio.sources import files
from tests.helpers import ts


def candles(spark):
    # Made-up candles with a padded currency code, a null volume and a repeated row.
    one = Decimal("1.2345678901")
    rows = []
    for base in ["BTC", " BTC", "ETH"]:
        t = ts("03-01 10:00:00")
        rows.append((t, one, one, one, one, None, ts("03-01 10:59:59.999"), one, 3, one, one, 0, base + "USDT", base, "USDT"))
    rows.append(rows[0])
    return spark.createDataFrame(rows, RATE_CANDLES)


def test_jsonl_round_trip_and_folder_rewrite(spark, tmp_path):
    df = candles(spark)
    folder = str(tmp_path / "jsonl")
    files.write_candles_jsonl(df, folder)
    back = files.read_candles_jsonl(spark, folder)
    assert back.dtypes == df.dtypes
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, df.collect()))
    files.write_candles_jsonl(df.filter("base_currency = 'ETH'").limit(0).unionByName(df.filter("base_currency = 'ETH'")), folder)
    again = files.read_candles_jsonl(spark, folder)
    assert again.count() == df.count()
    assert sorted(p.name for p in (tmp_path / "jsonl").iterdir() if p.is_dir()) == ["currency= BTC", "currency=BTC", "currency=ETH"]


def test_csv_round_trip_and_empty(spark, tmp_path):
    df = candles(spark)
    folder = str(tmp_path / "csv")
    assert files.write_csv(df, folder)
    back = files.read_csv(spark, folder, RATE_CANDLES)
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, df.collect()))
    assert not files.write_csv(df.limit(0), str(tmp_path / "none"))
    assert not (tmp_path / "none").exists()


def test_csv_keeps_every_value(spark, tmp_path):
    rng = random.Random(3)
    parts = ['"', ",", "\n", "\r", "\\", " ", "a", "\t", "é", "#", "'", "\\N", "null"]
    texts = [None, "", " ", '""', "\n", *("".join(rng.choices(parts, k=rng.randint(0, 6))) for _ in range(500))]
    at = dt.datetime(2025, 3, 1, 5, 0, 0, 1)
    small, large = Decimal("0.0000000001"), Decimal("-9999999999999999999999999999.9999999999")
    rows = [(t, i, rng.choice([None, Decimal(0), small, large]), rng.choice([None, at, at.replace(year=9999)])) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "text string, n int, amount decimal(38,10), at timestamp")
    folder = str(tmp_path / "csv")
    files.write_csv(df, folder)
    assert Counter(map(tuple, files.read_csv(spark, folder, df.schema).collect())) == Counter(map(tuple, df.collect()))


def test_wrong_header_or_value_fails(spark, tmp_path):
    schema = StructType([StructField("id", StringType()), StructField("n", IntegerType()), StructField("amount", DecimalType(38, 10)), StructField("at", TimestampType())])
    # Made-up files with one fault each.
    good = "a,1,1.5,2025-03-01T05:00:00.000Z"
    path = tmp_path / "t.csv"

    def read(header, *lines):
        path.write_text("\n".join([header, *lines]) + "\n")
        return files.read_csv(spark, str(path), schema).collect()

    assert read("id,n,amount,at", good)[0].amount == Decimal("1.5")
    for header in ("id,n,sum,at", "id,n,amount", "id,amount,n,at", "id,n,amount,at,more"):
        with pytest.raises(ValueError, match="sum|no column|amount expected"):
            read(header, good)
    for column, line in {
        "n": "a,x,1.5,2025-03-01T05:00:00.000Z",
        "amount": "a,1,1.12345678901,2025-03-01T05:00:00.000Z",
        "at": "a,1,1.5,2025-13-01T05:00:00.000Z",
    }.items():
        with pytest.raises(Exception, match=f"column {column} is declared"):
            read("id,n,amount,at", good, line)


def test_inferred_csv_parses_time(spark, tmp_path):
    # A made-up seed file with a header, as a warehouse seed would ship.
    seed = tmp_path / "users.csv"
    seed.write_text("user_id,kyc_level,created_at\n20,2,2023-06-29T10:00:00.000Z\n21,x,2023-07-01T00:00:00.000Z\n")
    inferred = files.read_csv_inferred(spark, str(seed), "created_at")
    assert dict(inferred.dtypes)["created_at"] == "timestamp"
    assert inferred.count() == 2
