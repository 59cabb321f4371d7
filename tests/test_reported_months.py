"""Restated months against the state of both inputs built anew for every report."""
from cambio.plans.reported_months import with_reports


def test_rows_are_not_dealt_out_by_month(spark):
    rows = spark.sql("select timestamp'2025-01-05' + make_interval(0, 0, 0, id) as at, timestamp'2025-01-01' as seen_from, null as seen_until from range(90)")
    loads = spark.sql("select explode(array(timestamp'2025-02-03', timestamp'2025-04-02')) as load_at")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = with_reports(rows, "at", loads)
        plan = found._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert found.count() == 86  # 5 January to 31 March
