"""Save stream rows that come after their window was closed, and correct its totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loadstar.operators.windows import interval_micros
from loadstar.streaming.stateful import VersionedState


def keep_late_rows(events: DataFrame, work: str, size: str, delay: str, time_col: str = "event_ts",
                   value: str = "qty") -> DataStreamWriter:
    """Writer that tells late rows by the rule of Spark's own windows.

    A row is late if its window had ended ``delay`` or more before the newest time of all earlier
    micro-batches. Late rows are saved whole, with their window, below ``<work>/late``; the totals
    of each micro-batch go to ``<work>/totals``. Rows without a time are ignored. A
    repeated micro-batch replaces what it wrote.
    """
    newest = VersionedState(events.sparkSession, f"{work}/newest")
    # Watermarks are whole milliseconds.
    millis = F.unix_millis(F.max(time_col)).alias("millis")

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.where(F.col(time_col).isNotNull()).persist()
        try:
            before = newest.read(batch_id)
            seen = before.first().millis if before is not None else None
            watermark = None if seen is None else seen * 1000 - interval_micros(delay)
            window = F.window(time_col, size)
            late = F.lit(False) if watermark is None else F.unix_micros(F.col("window.end")) <= watermark
            rows = batch.withColumn("window", window).withColumn("late", late).withColumn("window_start", F.col("window.start"))
            rows.where("late").drop("window", "late").write.mode("overwrite").parquet(f"{work}/late/batch_id={batch_id}")
            (rows.groupBy("window_start").agg(F.count_if("late").alias("n_late"), F.count(F.lit(1)).alias("n_rows"),
                                              F.sum(value).cast("long").alias("total_qty"))
             .write.mode("overwrite").parquet(f"{work}/totals/batch_id={batch_id}"))
            now = batch.agg(millis)
            newest.write(now if before is None else now.union(before).agg(F.max("millis").alias("millis")), batch_id)
        finally:
            batch.unpersist()

    return events.writeStream.foreachBatch(each).option("checkpointLocation", f"{work}/checkpoint")


def corrected_totals(spark: SparkSession, work: str) -> DataFrame:
    """``window_start, n_late, n_rows, total_qty`` of each window with late rows, which are included."""
    return (spark.read.parquet(f"{work}/totals").groupBy("window_start")
            .agg(*(F.sum(c).alias(c) for c in ("n_late", "n_rows", "total_qty"))).where("n_late > 0"))
