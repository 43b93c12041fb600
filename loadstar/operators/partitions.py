"""Partitioned warehouse tables fed from tab-delimited landing files.

Landing lines are ``id<TAB>name<TAB>location``. Parsing keeps what a delimited
text table would keep: an empty field stays ``''``, ``\\N`` is NULL, quotes and
carriage returns are data, missing fields are NULL and extra fields are ignored.
Partition values come from the file path (``.../day=20241106/hour=08/...``) and
stay text, so ``08`` keeps its leading zero. Input files are read in place and
never moved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.functions.text import SIGNED_INT_PATTERN
from loadstar.sources import tables

NULL_MARKER = "\\N"
VISIT_COLUMNS = ("id", "name", "location")


def path_value(path: Column, key: str) -> Column:
    """The ``key=value`` segment of a path, as text; NULL when absent."""
    v = F.regexp_extract(path, f"(?:^|/){key}=([^/]*)", 1)
    return F.when(v != "", v)


def _field(fields: Column, i: int) -> Column:
    f = F.get(fields, i)
    return F.when(f != F.lit(NULL_MARKER), f)


def parse_delimited(line: Column, delimiter: str = "\t") -> list[Column]:
    """Split a landing line into ``id int, name, location``, leniently."""
    fields = F.split(line, delimiter, -1)
    raw_id = _field(fields, 0)
    id_col = F.when(raw_id.rlike(SIGNED_INT_PATTERN), raw_id.try_cast("int"))
    empty = line == F.lit("")
    return [
        F.when(~empty, id_col).alias("id"),
        F.when(~empty, _field(fields, 1)).alias("name"),
        F.when(~empty, _field(fields, 2)).alias("location"),
    ]


def landing_rows(lines: DataFrame, levels: Sequence[str] = ("day",),
                 line_col: str = "line", path_col: str = "file_path",
                 delimiter: str = "\t") -> DataFrame:
    """Parsed landing lines with their partition values taken from the path."""
    return lines.select(*parse_delimited(F.col(line_col), delimiter),
                        *[path_value(F.col(path_col), k).alias(k) for k in levels])


def read_landing_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Landing text files as ``file_path, line`` rows, read in place.

    Lines end at line feeds only, so a carriage return before one stays part of
    the line, as in a delimited text table.
    """
    return spark.read.option("lineSep", "\n").text(list(paths)).select(
        F.input_file_name().alias("file_path"), F.col("value").alias("line"))


def create_partitioned(spark: SparkSession, table: str, columns: str,
                       partition_cols: Sequence[str]) -> None:
    """``CREATE TABLE IF NOT EXISTS`` a Parquet table partitioned by text columns."""
    parts = ", ".join(f"{c} STRING" for c in partition_cols)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}, {parts}) "
              f"USING parquet PARTITIONED BY ({', '.join(partition_cols)})")


def load_partitions(rows: DataFrame, table: str) -> None:
    """Add parsed rows to the partitions their partition columns name.

    Rows are rebalanced by partition first, so that not every task writes a small
    file into every partition.
    """
    levels = spark_partition_cols(rows.sparkSession, table)
    tables.append_partitioned(rows.hint("rebalance", *levels), table, levels)


def spark_partition_cols(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def copy_partition(spark: SparkSession, table: str, source_spec: dict[str, str],
                   target_spec: dict[str, str], dedupe: bool = False) -> None:
    """Replace partition ``target_spec`` with the rows of ``source_spec``.

    Source and target may be the same partition (a rewrite in place). Only the
    target partition changes; when the source is empty the target is emptied.
    The source rows are cut from the table's lineage first, because the write
    replaces files the read depends on.
    """
    src = spark.table(table)
    for k, v in source_spec.items():
        src = src.where(F.col(k) == F.lit(v))
    data_cols = [c for c in src.columns if c not in target_spec]
    rows = src.select(*data_cols)
    if dedupe:
        rows = rows.distinct()
    rows = tables.literal_partition(rows, target_spec)
    rows = rows.checkpoint(eager=True)
    if rows.isEmpty():
        tables.drop_partition(spark, table, target_spec)
        return
    tables.overwrite_partitions(rows, table)


def overwrite_partition_from(rows: DataFrame, table: str, spec: dict[str, str]) -> None:
    """Replace partition ``spec`` of ``table`` with ``rows`` (data columns only)."""
    spark = rows.sparkSession
    stamped = tables.literal_partition(rows, spec)
    if stamped.isEmpty():
        tables.drop_partition(spark, table, spec)
        return
    tables.overwrite_partitions(stamped, table)


def write_by_value(df: DataFrame, table: str, partition_col: str, value: Column) -> DataFrame:
    """Write each row into the partition named by ``value`` (dynamic partitions).

    A NULL value lands in the default partition and reads back as NULL. Returns
    the table as read back. Rows are rebalanced by the partition value first, so
    each task writes few partitions instead of every task writing a small file
    into every partition; adaptive execution splits a value that holds many rows
    (a busy day) into several tasks.
    """
    rows = df.withColumn(partition_col, value.cast("string")).hint("rebalance", partition_col)
    tables.overwrite_table(rows, table, [partition_col])
    return df.sparkSession.table(table)


def strict_lines(lines: DataFrame, line_col: str = "line", path_col: str = "file_path") -> DataFrame:
    """Check landing lines strictly and give each a status.

    ``empty`` for an empty line; ``field_count`` unless exactly three tab
    separated fields; ``bad_id`` unless the first is an optionally signed decimal
    integer within int range; else ``ok``. Only ``ok`` lines get ``id``, ``name``
    and ``location`` (``\\N`` read as NULL, the rest verbatim).
    """
    line = F.col(line_col)
    fields = F.split(line, "\t", -1)
    raw_id = F.get(fields, 0)
    id_col = F.when(raw_id.rlike(SIGNED_INT_PATTERN), raw_id.try_cast("int"))
    status = (F.when(line == "", "empty")
               .when(F.size(fields) != 3, "field_count")
               .when(id_col.isNull(), "bad_id")
               .otherwise("ok"))
    ok = status == "ok"
    return lines.select(
        path_col, "line_no", line_col, status.alias("status"),
        F.when(ok, id_col).alias("id"),
        F.when(ok, _field(fields, 1)).alias("name"),
        F.when(ok, _field(fields, 2)).alias("location"),
        path_value(F.col(path_col), "day").alias("day"),
        path_value(F.col(path_col), "hour").alias("hour"))
