"""How far users get through an ordered series of steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstar.functions.dates import utc_day_key

# Parts that one user's events are dealt to when they meet the time of the step before.
PARTS = 32


def funnel(events: DataFrame, steps: dict[str, str], user: str = "user_id", event: str = "event",
           time: str = "event_time") -> DataFrame:
    """Users that reached each step, by the UTC day of their first one.

    ``steps`` names the output column of each event, in order. A user reaches the first
    step at its earliest event, and each further one at the earliest event that is not
    before the step reached last. Without one, no later step counts. Events without a
    user or time are left out.

    Every event is shuffled once, and a busy user's are dealt to :data:`PARTS` tasks,
    which pass on one time each.
    """
    first, *later = steps.values()
    timed = events.where(F.col(user).isNotNull() & F.col(time).isNotNull())
    reached = (timed.where(F.col(event) == first).groupBy(F.col(user).alias("_user")).agg(F.min(time).alias("_at"))
               .select("_user", "_at", utc_day_key(F.col("_at")).alias("cohort_day"), F.lit(1).alias("_depth")))
    for name in later:
        reached = _next_step(reached, timed.where(F.col(event) == name).select(
            F.col(user).alias("_user"), F.col(time).alias("_time")))
    return reached.groupBy("cohort_day").agg(*[
        F.count_if(F.col("_depth") >= depth).alias(column) for depth, column in enumerate(steps, 1)])


def _next_step(reached: DataFrame, events: DataFrame) -> DataFrame:
    """``reached`` with the time of the next step, NULL from the first one missed."""
    before = reached.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    dealt = events.withColumn("_part", F.pmod(F.xxhash64("_time"), F.lit(PARTS)).cast("int"))
    same = [before[c] == dealt[c] for c in ("_user", "_part")]
    return (before.join(dealt, [*same, dealt["_time"] >= before["_at"]], "left")
            .groupBy(before["_user"], "cohort_day", "_depth").agg(F.min("_time").alias("_at"))
            .select("_user", "_at", "cohort_day", (F.col("_depth") + F.col("_at").isNotNull().cast("int")).alias("_depth")))

