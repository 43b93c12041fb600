"""Put new partitions of several tables in place together, or none of them.

The files of a partition are first written beside the table, where no reader sees them.
Publishing then only changes which folder the catalog names for the partition. If one of
several changes fails, those before it are taken back.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.sources import tables


@dataclass(frozen=True)
class Staged:
    """A partition whose files are written but not published."""

    table: str
    column: str
    value: str
    location: str


def _location(spark: SparkSession, table: str, spec: str = "") -> str | None:
    """Folder of a table, or of one of its partitions; None if there is no such partition."""
    if spec and spark.sql(f"SHOW PARTITIONS {table} {spec}").isEmpty():
        return None
    rows = spark.sql(f"DESCRIBE EXTENDED {table} {spec}").where("col_name = 'Location'").collect()
    return rows[0].data_type if rows else None


def stage_partition(rows: DataFrame, table: str, column: str, value: str, keep: bool = True) -> Staged:
    """Write ``rows`` as the next content of a partition of ``table``, which is created if absent.

    With ``keep``, the rows that the partition has now stay in it.
    """
    spark = rows.sparkSession
    rows = rows.drop(column)
    if not tables.table_exists(spark, table):
        spark.createDataFrame([], rows.schema).withColumn(column, F.lit("")).write.partitionBy(column).saveAsTable(table)
    target = spark.table(table)
    rows = rows.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in target.schema if f.name != column))
    if keep:
        rows = target.where(F.col(column) == value).drop(column).unionByName(rows)
    location = f"{_location(spark, table).rstrip('/')}__loads/{uuid.uuid4().hex}"
    rows.hint("rebalance").write.parquet(location)
    return Staged(table, column, value, location)


def _point(spark: SparkSession, part: Staged, location: str | None) -> None:
    """Let the catalog name another folder for the partition; None takes the partition away."""
    spec = f"PARTITION ({part.column} = '{part.value}')"
    if location is None:
        spark.sql(f"ALTER TABLE {part.table} DROP IF EXISTS {spec}")
    elif _location(spark, part.table, spec) is None:
        spark.sql(f"ALTER TABLE {part.table} ADD {spec} LOCATION '{location}'")
    else:
        spark.sql(f"ALTER TABLE {part.table} {spec} SET LOCATION '{location}'")
    spark.catalog.refreshTable(part.table)


def publish(spark: SparkSession, parts: Sequence[Staged]) -> None:
    """Publish all partitions. After a failure, every table has its former content."""
    done = []
    try:
        for part in parts:
            done.append((part, _location(spark, part.table, f"PARTITION ({part.column} = '{part.value}')")))
            _point(spark, part, part.location)
    except Exception:
        for part, before in reversed(done):
            _point(spark, part, before)
        raise
