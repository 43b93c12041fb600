"""Named Parquet tables in a folder, and partitioned warehouse tables in the catalog."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create a catalog database, optionally at an explicit shared location."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")


def scan_table(spark: SparkSession, table: str) -> DataFrame:
    """Read every partition of a catalog table.

    The catalog keeps partition columns last and typed as declared, so a
    partition value such as ``01`` or ``20241105`` stays text.
    """
    return spark.table(table)


def _ordered(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    data = [c for c in df.columns if c not in partition_cols]
    return df.select(*data, *partition_cols)


def append_partitioned(df: DataFrame, table: str, partition_cols: Sequence[str]) -> None:
    """Append rows to a partitioned table, creating it when absent.

    Existing partitions are never touched; new partition values are added.
    """
    spark = df.sparkSession
    df = _ordered(df, partition_cols)
    if not table_exists(spark, table):
        spark.createDataFrame([], df.schema).write.partitionBy(*partition_cols).saveAsTable(table)
    df.select(*spark.table(table).columns).write.mode("append").insertInto(table)


def overwrite_table(df: DataFrame, table: str, partition_cols: Sequence[str] = (),
                    bucket_by: tuple[int, str] | None = None) -> None:
    """Replace a whole table: every earlier partition is removed.

    The rows are first written to a staging table beside the target. Only after
    that write has succeeded is the old table renamed away and the staging table
    renamed into its place. If that fails, the old table gets its name back; it is
    dropped last. So a failed job leaves the old table as it was, and ``df`` may
    read the table it replaces. The result is a managed table of the
    target's database (an external target's files are left where they were).
    ``bucket_by=(n, column)`` stores the table in ``n`` buckets sorted by
    ``column``, so later joins and merges on that column read it without a
    shuffle.
    """
    spark = df.sparkSession
    df = _ordered(df, partition_cols)
    staging = f"{table}__staging_{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("overwrite")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    if bucket_by:
        writer = writer.bucketBy(bucket_by[0], bucket_by[1]).sortBy(bucket_by[1])
    writer.saveAsTable(staging)
    if not table_exists(spark, table):
        rename_table(spark, staging, table)
        return
    old = f"{staging}_old"
    rename_table(spark, table, old)
    try:
        rename_table(spark, staging, table)
    except Exception:
        rename_table(spark, old, table)
        raise
    spark.sql(f"DROP TABLE {old}")


def rename_table(spark: SparkSession, table: str, name: str) -> None:
    spark.sql(f"ALTER TABLE {table} RENAME TO {name}")
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        # Some catalogs move the table folder on rename but keep partition
        # entries pointing at the old one; resync them from the folder.
        spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace exactly the partitions present in ``df``; others stay as they were.

    Uses dynamic partition overwrite for this one write only.
    """
    spark = df.sparkSession
    target_cols = spark.table(table).columns
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, "static")
    spark.conf.set(key, "dynamic")
    try:
        df.select(*target_cols).write.mode("overwrite").insertInto(table, overwrite=True)
    finally:
        spark.conf.set(key, before)


def show_partitions(spark: SparkSession, table: str) -> DataFrame:
    """Partition names of a table, such as ``day=20241106/hour=01``."""
    return spark.sql(f"SHOW PARTITIONS {table}")


def table_inventory(spark: SparkSession, database: str) -> DataFrame:
    """Every table of a catalog database with its row and partition counts.

    The table list is catalog metadata (a handful of names); the counts are
    Spark jobs over each table.
    """
    before = spark.catalog.currentDatabase()
    spark.sql(f"USE {database}")
    try:
        names = [r.tableName for r in spark.sql("SHOW TABLES").collect() if not r.isTemporary]
    finally:
        spark.catalog.setCurrentDatabase(before)
    rows = []
    for name in sorted(names):
        parts = [c.name for c in spark.catalog.listColumns(f"{database}.{name}") if c.isPartition]
        n_parts = spark.sql(f"SHOW PARTITIONS {database}.{name}").count() if parts else 0
        rows.append((name, spark.table(f"{database}.{name}").count(), n_parts))
    return spark.createDataFrame(rows, "table_name string, n_rows bigint, n_partitions bigint")


def drop_partition(spark: SparkSession, table: str, spec: dict[str, str]) -> None:
    cond = ", ".join(f"{k} = '{v}'" for k, v in spec.items())
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({cond})")


def literal_partition(df: DataFrame, spec: dict[str, str]) -> DataFrame:
    """Stamp constant partition values onto rows (a static partition spec)."""
    for k, v in spec.items():
        df = df.withColumn(k, F.lit(v).cast("string"))
    return df
