"""Approximate answers stay within their stated error of the exact ones."""

import math

from pyspark.sql import functions as F
from loadstar.plans import reports


def test_daily_quantiles_within_rank_error(spark, sf001):
    approx = {r.day: r for r in reports.order_amount_quantiles_approx(spark, sf001).collect()}
    ev = reports.int_string_cast(spark, sf001).join(
        spark.read.parquet(f"{sf001}/order_events.parquet").select("seq", "event_ts"), "seq")
    ev = ev.where(F.col("amount").isNotNull() & F.col("event_ts").isNotNull()) \
        .withColumn("day", F.date_format("event_ts", "yyyyMMdd"))
    by_day = {}
    for r in ev.select("day", "amount").collect():
        by_day.setdefault(r.day, []).append(r.amount)
    assert set(by_day) == set(approx)
    for day, values in by_day.items():
        values.sort()
        n = len(values)
        a = approx[day]
        assert a.n == n
        slack = max(1, math.floor(0.01 * n))
        for q, est in ((0.5, a.p50), (0.95, a.p95)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == est]
            assert positions and min(abs(p - target) for p in positions) <= slack


def test_day_keys_ignore_the_session_time_zone(spark, sf001):
    from loadstar.plans import reports

    def run():
        days = sorted(tuple(r) for r in reports.order_amount_quantiles_approx(spark, sf001)
                      .select("day", "n").collect())
        hot = sorted(tuple(r) for r in reports.hot_users_approx(spark, sf001).collect())
        return days, hot

    utc = run()
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        assert run() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
