"""Jobs that write warehouse tables.

Each job takes the session, the folder of source tables and, optionally, the
catalog database to write into. Without one, a fresh database is created below
the shared checkpoint folder, so reruns never collide with earlier tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.operators import ingest, mall_log, partitions, versions
from loadstar.operators.ingest import LOAD_DATE_COL
from loadstar.session import new_work_dir
from loadstar.sources import tables
from loadstar.sources.tables import read_table

COUPON_TIMES = ("get_time", "used_time", "pay_time")
VISIT_SCHEMA = "id INT, name STRING, location STRING"


def fresh_database(spark: SparkSession, prefix: str = "loadstar") -> str:
    name = f"{prefix}_{uuid.uuid4().hex[:10]}"
    tables.create_database(spark, name, new_work_dir(spark, name))
    return name


def _db(spark: SparkSession, database: str | None) -> str:
    return database or fresh_database(spark)


# --- snapshots ------------------------------------------------------------------------

def snapshot_load(spark: SparkSession, base_dir: str, cutoff: str = "20241110",
                  database: str | None = None) -> DataFrame:
    """Replace the warehouse order table with orders changed before ``cutoff``."""
    db = _db(spark, database)
    return ingest.snapshot_load(read_table(spark, base_dir, "order_master"),
                                f"{db}.ods_order_master", cutoff)


def _summary(spark: SparkSession, table_name: str, target: str) -> DataFrame:
    return spark.table(target).agg(
        F.lit(table_name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"),
        F.min("modified_time").alias("min_time"), F.max("modified_time").alias("max_time"))


def snapshot_load_tables(spark: SparkSession, base_dir: str, cutoff: str = "20241110",
                         database: str | None = None) -> DataFrame:
    """Snapshot both order tables with one cutoff; one summary row per table.

    Each target is replaced by its own write, so one table's failure leaves the
    other either fully replaced or untouched.
    """
    db = _db(spark, database)
    out = None
    for name in ("order_master", "order_detail"):
        target = f"{db}.ods_{name}"
        ingest.snapshot_load(read_table(spark, base_dir, name), target, cutoff)
        s = _summary(spark, name, target)
        out = s if out is None else out.unionByName(s)
    return out


def snapshot_load_columns(spark: SparkSession, base_dir: str, cutoff: str = "20241110",
                          database: str | None = None) -> DataFrame:
    """Replace the warehouse coupon table with coupons whose three days precede ``cutoff``."""
    db = _db(spark, database)
    return ingest.snapshot_load(read_table(spark, base_dir, "coupon_use"), f"{db}.ods_coupon_use",
                                cutoff, COUPON_TIMES)


def daily_increment_replay(spark: SparkSession, base_dir: str, start: str = "20241101",
                           days: int = 18, database: str | None = None) -> DataFrame:
    """Rebuild the order table by a snapshot, then one incremental load per day.

    Day ``D`` loads rows changed after the cursor and on or before ``D``, so each
    day sees only what had changed by then. The cursor is read from the target
    once, after the snapshot; as this job is the table's only writer, each later
    cursor is the greater of the previous one and the newest day just appended,
    which is measured while the day's rows are written, so neither the source nor
    the growing target is scanned again for it.
    """
    from loadstar.functions.dates import shift_day
    db = _db(spark, database)
    target = f"{db}.ods_order_master"
    source = read_table(spark, base_dir, "order_master")
    ingest.snapshot_load(source, target, start)
    report = [(0, start, None, spark.table(target).count())]
    cursor = ingest.read_cursor(spark.table(target), ["modified_time"])
    for k in range(1, days + 1):
        day = shift_day(start, k - 1)
        cond = ingest.after_cursor("modified_time", cursor) & (F.col("modified_time") <= F.lit(day))
        rows = ingest.stamp(source.where(cond), day)
        stats = ingest.append_counted(rows, target, LOAD_DATE_COL, F.count(F.lit(1)).alias("n"),
                                      F.max("modified_time").alias("newest"))
        report.append((k, day, cursor, stats["n"]))
        if stats["newest"] is not None and (cursor is None or stats["newest"] > cursor):
            cursor = stats["newest"]
    return spark.createDataFrame(report, "step INT, etl_date STRING, cursor_before STRING, n_rows BIGINT")


def merge_latest_orders(spark: SparkSession, base_dir: str, load_date: str = "20241118",
                        database: str | None = None) -> DataFrame:
    """Current-state order table: the latest version per id over history and source."""
    db = _db(spark, database)
    return versions.merge_latest(read_table(spark, base_dir, "ods_order_master"),
                                 read_table(spark, base_dir, "order_master"),
                                 load_date, f"{db}.order_master_current")


def order_history(spark: SparkSession, base_dir: str, load_date: str = "20241118",
                  database: str | None = None) -> DataFrame:
    """History table of orders: every version, and until when it held."""
    target = f"{_db(spark, database)}.order_history"
    history = versions.version_history(read_table(spark, base_dir, "ods_order_master"),
                                       read_table(spark, base_dir, "order_master"), load_date)
    tables.overwrite_table(history, target)
    return spark.table(target)


def order_wide_table(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """Report table of order lines, each with its order's customer, city and status."""
    target = f"{_db(spark, database)}.order_wide"
    tables.overwrite_table(versions.order_lines_wide(read_table(spark, base_dir, "ods_order_detail"),
                                                     read_table(spark, base_dir, "ods_order_master")), target)
    return spark.table(target)


def create_insert(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """Create a plain (unpartitioned) table by DDL and fill it with ``INSERT ... SELECT``."""
    db = _db(spark, database)
    read_table(spark, base_dir, "name_pool").createOrReplaceTempView("name_pool_rows")
    spark.sql(f"CREATE TABLE {db}.people (id INT, name STRING) USING parquet")
    spark.sql(f"INSERT INTO {db}.people SELECT CAST(name_id AS INT), name FROM name_pool_rows")
    return spark.table(f"{db}.people")


# --- partitions -------------------------------------------------------------------------

def dynamic_partition(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """Each order written into the partition named by its own change day."""
    db = _db(spark, database)
    om = read_table(spark, base_dir, "order_master")
    return partitions.write_by_value(om, f"{db}.order_by_day", "part_day", F.col("modified_time"))


def _visit_table(spark: SparkSession, base_dir: str, table: str, levels: tuple[str, ...]) -> None:
    partitions.create_partitioned(spark, table, VISIT_SCHEMA, levels)
    rows = partitions.landing_rows(read_table(spark, base_dir, "visit_lines"), levels)
    partitions.load_partitions(rows, table)


def load_partition(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """Landing lines loaded into day and hour partitions named by their paths."""
    db = _db(spark, database)
    table = f"{db}.visits_hourly"
    _visit_table(spark, base_dir, table, ("day", "hour"))
    return tables.scan_table(spark, table)


def partition_maintenance(spark: SparkSession, base_dir: str, copy_from: str = "20241106",
                          copy_to: str = "20241107", database: str | None = None) -> DataFrame:
    """Load landing lines by day, copy one day's partition onto the next, list partitions."""
    db = _db(spark, database)
    table = f"{db}.visits_daily"
    _visit_table(spark, base_dir, table, ("day",))
    partitions.copy_partition(spark, table, {"day": copy_from}, {"day": copy_to})
    listed = tables.show_partitions(spark, table)
    if not listed.where(~F.col("partition").rlike(r"\Aday=([0-9]{8}|__HIVE_DEFAULT_PARTITION__)\z")).isEmpty():
        raise ValueError(f"{table} holds partitions not named day=yyyyMMdd")
    return tables.scan_table(spark, table)


def overwrite_two_level(spark: SparkSession, base_dir: str, day: str = "20241106", hour: str = "01",
                        database: str | None = None) -> DataFrame:
    """Replace one (day, hour) partition with a whole day of the one-level table."""
    db = _db(spark, database)
    hourly, daily = f"{db}.visits_hourly", f"{db}.visits_daily"
    _visit_table(spark, base_dir, hourly, ("day", "hour"))
    _visit_table(spark, base_dir, daily, ("day",))
    rows = spark.table(daily).where(F.col("day") == day).select("id", "name", "location")
    partitions.overwrite_partition_from(rows, hourly, {"day": day, "hour": hour})
    return tables.scan_table(spark, hourly)


# --- validation with quarantine ------------------------------------------------------------

def mall_log_validate(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """Valid log records to a typed table, the others with their reason to quarantine."""
    db = _db(spark, database)
    checked = mall_log.validate(read_table(spark, base_dir, "mall_log"), keep=("log_ts", "value"))
    # Parse once for both tables; only quarantined records keep their payload,
    # so the lineage cut stays narrow.
    bad = F.col("status") != mall_log.STATUS_OK
    checked = checked.withColumn("value", F.when(bad, F.col("value"))).checkpoint(eager=True)
    ok = checked.where(F.col("status") == mall_log.STATUS_OK)
    ok.drop("value").write.mode("overwrite").saveAsTable(f"{db}.mall_log_typed")
    (checked.where(F.col("status") != mall_log.STATUS_OK)
     .select(*mall_log.KEY_COLS, "log_ts", "value", "status")
     .write.mode("overwrite").saveAsTable(f"{db}.mall_log_quarantine"))
    typed = spark.table(f"{db}.mall_log_typed").select(
        *mall_log.KEY_COLS, "status", "event", "user_id", "event_ms", "event_time")
    bad = spark.table(f"{db}.mall_log_quarantine").select(
        *mall_log.KEY_COLS, "status", F.lit(None).cast("string").alias("event"),
        F.lit(None).cast("bigint").alias("user_id"), F.lit(None).cast("bigint").alias("event_ms"),
        F.lit(None).cast("timestamp").alias("event_time"))
    return typed.unionByName(bad)


def visit_lines_validate(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """Strictly checked landing lines: good ones to day/hour partitions, the rest quarantined."""
    db = _db(spark, database)
    checked = partitions.strict_lines(read_table(spark, base_dir, "visit_lines"))
    checked = checked.withColumn("line", F.when(F.col("status") != "ok", F.col("line"))).checkpoint(eager=True)
    good = checked.where(F.col("status") == "ok")
    (good.select("file_path", "line_no", "id", "name", "location", "day", "hour").hint("rebalance", "day", "hour")
     .write.mode("overwrite").partitionBy("day", "hour").saveAsTable(f"{db}.visits_clean"))
    (checked.where(F.col("status") != "ok").select("file_path", "line_no", "line", "status", "day", "hour")
     .write.mode("overwrite").saveAsTable(f"{db}.visits_quarantine"))
    clean = spark.table(f"{db}.visits_clean").select(
        "file_path", "line_no", F.lit("ok").alias("status"), "id", "name", "location", "day", "hour")
    bad = spark.table(f"{db}.visits_quarantine").select(
        "file_path", "line_no", "status", F.lit(None).cast("int").alias("id"),
        F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("location"), "day", "hour")
    return clean.unionByName(bad)
