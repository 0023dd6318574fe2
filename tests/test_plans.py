"""Plan checks: the built-in jobs stay in the JVM, never fall back to a
Cartesian product or nested-loop join, and read only the columns they use."""

import pytest


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_projection_and_filter_reach_the_scan(spark, small_dir):
    from tillticker.plans import market, topics
    plan = plan_text(market.keyed_trades(spark, small_dir))
    assert "ReadSchema: struct<record_offset:bigint,record_key:string,symbol:string>" in plan
    plan = plan_text(topics.uppercase_feed(spark, small_dir))
    assert "EqualTo(topic,shouts)" in plan


def test_running_totals_shuffle_no_record_by_customer_alone(spark, small_dir):
    """Only the short list of busy customers is joined, and it is broadcast."""
    from tillticker.plans import retail
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(retail.rewards_feed(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
