"""Table layouts change no content; partition rewrites touch only their dates."""

from collections import Counter

from pyspark.sql import functions as F

from cambio import jobs
from cambio.operators.zorder import zorder
from cambio.sources import tables
from tests.example_tables import write_tables


def bag(df):
    return Counter(map(tuple, df.collect()))


def test_zorder_keeps_rows_and_clusters(spark, small_tables):
    fact = jobs.transaction_fact(spark, small_tables)
    clustered = zorder(fact, ["user_id", "created_at"], files=4)
    assert bag(clustered.select(*fact.columns)) == bag(fact)
    spans = clustered.groupBy(F.spark_partition_id().alias("p")).agg(
        F.min("created_at").alias("lo"), F.max("created_at").alias("hi"), F.countDistinct("user_id").alias("users")
    ).collect()
    assert len(spans) == 4
    total_users = fact.select("user_id").distinct().count()
    assert all(s.users < total_users for s in spans)
    assert bag(jobs.fact_clustering(spark, small_tables)) == bag(fact)


def test_clustering_writes_the_fact_once(spark, tmp_path, monkeypatch):
    written, write_table = [], tables.write_table

    def noted(df, path, *args, **options):
        written.append(path.rsplit("/", 1)[-1])
        write_table(df, path, *args, **options)

    monkeypatch.setattr(tables, "write_table", noted)
    raw = write_tables(spark, str(tmp_path))
    assert bag(jobs.fact_clustering(spark, raw)) == bag(jobs.Warehouse(spark, raw).fact_plan)
    assert written == ["fct_transactions_zorder"]


def test_files_are_even_when_the_boundaries_come_from_another_frame(spark):
    rows = spark.range(40_000).selectExpr(
        "if(id % 50 = 0, null, format_string('u%04d', id * 7919 % 997)) as user", "if(id % 70 = 0, null, timestamp_seconds(id * 104729 % 40000)) as at", "id"
    )
    parts = zorder(rows, ["user", "at"], files=8, sample_from=rows.select("at", "user"))
    assert parts.columns == rows.columns and bag(parts) == bag(rows)
    sizes = [r["count"] for r in parts.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 1.3 * 5000


def test_partitioned_write_replaces_only_given_dates(spark, small_tables, tmp_path):
    fact = jobs.transaction_fact(spark, small_tables)
    path = str(tmp_path / "fact")
    tables.write_table(fact, path, partition_by=["transaction_date"])
    first_day = fact.agg(F.min("transaction_date")).first()[0]
    changed = fact.filter(F.col("transaction_date") == first_day).withColumn("status", F.lit("rewritten"))
    tables.write_table(changed, path, partition_by=["transaction_date"])
    back = tables.read_table(spark, path)
    assert back.count() == fact.count()
    assert back.filter(F.col("status") == "rewritten").count() == changed.count()
    per_date = {r.transaction_date: r.rows for r in jobs.partitioned_fact_write(spark, small_tables).collect()}
    assert sum(per_date.values()) == fact.count()


def test_kyc_audit_stores_only_the_columns_it_reads(spark, tmp_path, monkeypatch):
    stored, materialize = {}, tables.materialize

    def noted(df, path, **options):
        stored[path.rsplit("/", 1)[-1]] = df.columns
        return materialize(df, path, **options)

    monkeypatch.setattr(tables, "materialize", noted)
    assert jobs.kyc_audit(spark, write_tables(spark, str(tmp_path))).count() > 0
    assert len(stored) == 2
    assert not {"source_amount", "destination_amount", "transaction_date"} & {c for columns in stored.values() for c in columns}
