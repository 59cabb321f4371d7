"""Hot-key splitting keeps join results exact; plans stay on the JVM."""

from collections import Counter

from pyspark.sql import functions as F

from cambio import jobs
from cambio.operators.intervals import point_in_time_join
from cambio.operators.skew import salted_join


def test_salted_join_equals_plain_join(spark):
    big = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 17).cast("string")).alias("k"),
        F.col("id").alias("v"),
    ).unionByName(spark.createDataFrame([(None, 1)], "k string, v long"))
    small = spark.createDataFrame([("hot", 1), ("hot", 2), ("3", 9), ("99", 0)], "k string, w int")
    for how in ["inner", "left", "left_semi", "left_anti"]:
        plain = big.join(small, "k", how)
        salted = salted_join(big, small, ["k"], how, rows_per_task=100)
        cols = plain.columns
        assert Counter(map(tuple, salted.select(*cols).collect())) == Counter(map(tuple, plain.collect())), how
        hashed = salted_join(big, small, ["k"], how, rows_per_task=100, hash_small=True)
        assert Counter(map(tuple, hashed.select(*cols).collect())) == Counter(map(tuple, plain.collect())), how
    cond = salted_join(big, small, ["k"], "inner", condition=lambda l, s: l("v") > s("w") * 1000, rows_per_task=50)
    plain = big.join(small, (big.k == small.k) & (big.v > small.w * 1000)).select(big.k, "v", "w")
    assert Counter(map(tuple, cond.collect())) == Counter(map(tuple, plain.collect()))


def test_hot_user_split_gives_the_same_fact(spark, small_tables):
    from cambio.plans import marts

    wh = jobs.Warehouse(spark, small_tables)
    split = marts.transaction_fact(marts.match_kyc(wh.valued, wh.history, user_counts_from=wh.stg_transactions, rows_per_task=50))
    whole = marts.transaction_fact(wh.matched())
    assert Counter(map(tuple, split.collect())) == Counter(map(tuple, whole.collect()))


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_or_nested_loops_in_batch_plans(spark, small_tables):
    wh = jobs.Warehouse(spark, small_tables)
    for df in [wh.valued, wh.matched(), wh.history, jobs.check_report(spark, small_tables), jobs.rate_table_build(spark, small_tables)]:
        text = df._jdf.queryExecution().sparkPlan().toString()
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "FlatMapGroupsInPandas" not in text
        assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


def test_transactions_are_not_sorted_to_find_their_kyc_range(spark):
    facts = spark.range(100).select(F.lit("u").alias("user_id"), F.timestamp_seconds("id").alias("created_at"))
    ranges = spark.sql("select 'u' user_id, 1 kyc_level, 1 kyc_version, timestamp_seconds(0) valid_from, timestamp_seconds(50) valid_to")
    for keep_unmatched, rows in [(False, 50), (True, 100)]:
        matched = point_in_time_join(facts, ranges.repartition(2), keep_unmatched=keep_unmatched)
        assert matched.count() == rows
        text = matched._jdf.queryExecution().sparkPlan().toString()
        assert "ShuffledHashJoin" in text and "SortMergeJoin" not in text


def test_filters_reach_the_scan(spark, small_tables):
    from cambio.plans.staging import current_extract

    wh = jobs.Warehouse(spark, small_tables)
    text = current_extract(wh.raw("user_extracts")).select("user_id")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<load_at:timestamp,user_id:string>" in text
    assert "EqualTo(load_at," in text


def test_copies_of_one_row_spread_over_buckets(spark):
    from cambio.operators.skew import hot_keys

    copies = spark.range(0, 4000, numPartitions=8).select(F.lit("hot").alias("k"), F.lit(1).alias("v"))
    small = spark.createDataFrame([("hot", 7)], "k string, w int")
    joined = salted_join(copies, small, ["k"], "inner", rows_per_task=500)
    assert joined.count() == 4000
    hot = hot_keys(copies, ["k"], 500).collect()
    assert hot[0]["_buckets"] == 8


def test_a_key_with_a_million_rows_is_split(spark):
    from cambio.operators.skew import hot_keys

    hot = hot_keys(spark.range(1_000_000).select(F.lit("hot").alias("k")), ["k"]).collect()
    assert [(r.k, r._buckets) for r in hot] == [("hot", 10)]


def test_more_users_give_more_tasks_not_larger_ones(spark, tmp_path):
    key = "spark.sql.adaptive.coalescePartitions.parallelismFirst"
    time = "timestamp'2025-01-01 00:00:00'"
    users = spark.range(300_000).selectExpr(f"{time} load_at", "md5(cast(id as string)) user_id", "1 kyc_level", f"{time} created_at", f"{time} updated_at")
    users.write.parquet(str(tmp_path / "user_extracts.parquet"))
    spark.conf.set(key, "false")  # tasks as large as allowed, however few
    try:
        history = jobs.kyc_history(spark, str(tmp_path))
        sizes = [r["count"] for r in history.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset(key)
    assert sum(sizes) == 300_000 and len(sizes) > 1
