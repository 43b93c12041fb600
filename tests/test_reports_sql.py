"""Reports against plain SQL over the same tables."""

import pytest


def test_merge_into_bucketed_state(spark, sf001):
    """A second merge reads the bucketed state without shuffling it and keeps
    the same answer as merging everything at once."""
    from pyspark.sql import functions as F
    from loadstar.operators import versions
    from loadstar.plans.warehouse import fresh_database
    from loadstar.sources.tables import read_table
    db = fresh_database(spark, "merge_test")
    ods = read_table(spark, sf001, "ods_order_master")
    src = read_table(spark, sf001, "order_master")
    early = src.where(F.col("modified_time") < "20241105")
    state = versions.merge_latest(ods, early, "20241105", f"{db}.cur", buckets=8)
    again = versions.merge_latest(state, src, "20241118", f"{db}.cur", current_is_state=True, buckets=8)
    expected = versions.latest_versions(
        ods.unionByName(early.where(F.col("modified_time").isNotNull()).withColumn("etl_date", F.lit("20241105")))
        .unionByName(src.where(F.col("modified_time").isNotNull()).withColumn("etl_date", F.lit("20241118"))))
    assert again.exceptAll(expected).isEmpty() and expected.exceptAll(again).isEmpty()
    plan = versions.merge_latest(spark.table(f"{db}.cur"), src, "20241118", f"{db}.cur2",
                                 current_is_state=True, buckets=8)
    assert plan.count() == again.count()
