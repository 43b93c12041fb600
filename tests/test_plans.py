"""Physical plans: filters reach the scan, partitions are pruned, no global windows."""

from pyspark.sql import functions as F

from loadstar.operators import ingest, windows
from loadstar.plans.warehouse import fresh_database


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cursor_filter_reaches_the_scan(spark, sf001):
    src = spark.read.parquet(f"{sf001}/order_master.parquet")
    plan = plan_text(src.where(ingest.after_cursor("modified_time", "20241109")))
    assert "PushedFilters: [IsNotNull(modified_time), GreaterThan(modified_time,20241109)]" in plan


def test_partition_filter_prunes(spark, sf001):
    db = fresh_database(spark, "plan_test")
    ods = spark.read.parquet(f"{sf001}/ods_order_master.parquet")
    ods.write.partitionBy("etl_date").saveAsTable(f"{db}.t")
    plan = plan_text(spark.table(f"{db}.t").where(F.col("etl_date") == "20241105").select("id"))
    assert "PartitionFilters: [isnotnull(etl_date" in plan and "ReadSchema: struct<id:bigint>" in plan


def test_only_bucket_summaries_meet_in_one_partition(spark, sf001):
    # The prefix over buckets reads one summary row per bucket; rows of the
    # table itself are never gathered into one partition.
    ev = spark.read.parquet(f"{sf001}/order_events.parquet")
    lines = plan_text(windows.count_windows(ev, ["seq"], 5)).splitlines()
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert singles
    for i in singles:
        assert "HashAggregate(keys=[__os_bucket" in lines[i + 1]


def test_sessions_per_key_broadcast_nothing(spark):
    """The summary joined back has rows for each key, so it is as large as the table allows."""
    rows = spark.sql("""SELECT user, timestamp_seconds(s) AS at FROM
        VALUES (1, 0), (1, 60), (1, 3600), (NULL, 10), (NULL, 70), (2, 5) AS t(user, s)""")
    out = windows.sessions(rows, "at", "1 minute", keys=["user"], num_buckets=3)
    assert "Broadcast" not in plan_text(out)
    got = {(r.user, r.s, r.n_rows) for r in out.withColumn("s", F.unix_seconds("session_start")).collect()}
    assert got == {(1, 0, 2), (1, 3600, 1), (None, 10, 2), (2, 5, 1)}
