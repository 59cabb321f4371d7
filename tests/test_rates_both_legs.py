"""Both-leg rate build covers source currencies too."""

from cambio import jobs


def test_both_legs_superset(spark, small_tables):
    dest = jobs.rate_table_build(spark, small_tables)
    both = jobs.rate_table_build_both_legs(spark, small_tables)
    d = {tuple(r) for r in dest.select("symbol", "open_time").collect()}
    b = {tuple(r) for r in both.select("symbol", "open_time").collect()}
    assert d <= b
    assert both.groupBy("symbol", "open_time").count().filter("count > 1").count() == 0
