"""Load text files that arrive in a folder, each line once and with its number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loadstar.operators.partitions import strict_lines
from loadstar.session import path_exists

LINES = "file_path string, line_no long, id int, name string, location string, load int, day string, hour string"
SET_ASIDE = "file_path string, line_no long, line string, status string, day string, hour string, load int"


def text_files(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all files below ``folder`` as a stream: ``line, file, block``.

    Only a line feed ends a line. A large file is read in several blocks; ``block`` is
    the byte at which a line's block starts.
    """
    return (spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
            .select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.file_block_start").alias("block")))


def number_lines(lines: DataFrame) -> DataFrame:
    """``file, line_no, line`` of one micro-batch; lines count from 1 in each file.

    A task reads a block from front to back, so its rows' ids follow each other. The lines
    of a file's earlier blocks come from a summary with one row for each block.
    """
    placed = lines.withColumn("id", F.monotonically_increasing_id())
    blocks = placed.groupBy("file", "block").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.expr("sum(n) OVER (PARTITION BY file ORDER BY block) - n")
    starts = blocks.select("file", "block", (before - F.col("first") + 1).alias("shift"))
    return placed.join(starts, ["file", "block"]).select("file", (F.col("id") + F.col("shift")).alias("line_no"), "line")


def land_folder(spark: SparkSession, folder: str, target: str) -> DataStreamWriter:
    """Writer that checks and loads each new file below ``folder``, which stays as it is.

    Well-formed lines go to ``<target>/lines``, partitioned by load, day and hour, others with
    their status to ``<target>/set_aside``. A load is one micro-batch. If it is repeated
    after a failure, it replaces its own files, so each line is there once. Started again
    with the same ``target``, the stream resumes. Set the trigger and start it.
    """
    root = folder.rstrip("/").split(":", 1)[-1]
    path = F.expr("substring(file, instr(file, root) + length(root))")

    def load(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            named = number_lines(batch).withColumn("root", F.lit(root)).select(path.alias("file_path"), "line_no", "line")
            checked = strict_lines(named).persist()
            try:
                good = checked.where("status = 'ok'").select(
                    "file_path", "line_no", "id", "name", "location", "day", "hour").hint("rebalance", "day", "hour")
                good.write.mode("overwrite").partitionBy("day", "hour").parquet(f"{target}/lines/load={batch_id}")
                checked.where("status <> 'ok'").select("file_path", "line_no", "line", "status", "day", "hour") \
                    .write.mode("overwrite").parquet(f"{target}/set_aside/load={batch_id}")
            finally:
                checked.unpersist()
        finally:
            batch.unpersist()

    return (text_files(spark, folder).writeStream.foreachBatch(load)
            .option("checkpointLocation", f"{target}/checkpoint"))


def landed_lines(spark: SparkSession, target: str) -> DataFrame:
    """Every line that :func:`land_folder` has loaded or set aside, with its status."""
    def read(name: str, schema: str) -> DataFrame:
        path = f"{target}/{name}"
        return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)

    good = read("lines", LINES).withColumn("status", F.lit("ok"))
    both = good.unionByName(read("set_aside", SET_ASIDE).drop("line"), allowMissingColumns=True)
    return both.select("file_path", "line_no", "status", "id", "name", "location", "day", "hour")
