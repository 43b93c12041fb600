"""Read-only jobs over the operational tables, the warehouse copies and the streams.

Each function takes the session and the folder holding the tables
(``<base_dir>/<table>.parquet``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.functions import dates, json as J, text
from loadstar.functions.eventtime import lag_millis, millis_to_timestamp
from loadstar.operators import balances, funnel, ingest, mall_log, order_log, sketches, versions, watermark, windows
from loadstar.sources.tables import read_table

ORDER_COLS = ["id", "order_sn", "customer_id", "name", "city", "order_status", "order_money",
              "shipping_fee", "create_time", "modified_time"]
COUPON_TIMES = ("get_time", "used_time", "pay_time")


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_events")


def _amount(col: str = "amount_text"):
    return text.parse_int_text(F.col(col))


# --- cursors and previews --------------------------------------------------------

def cursor_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest change day in the warehouse order table: where the next load starts."""
    return ingest.cursor_of(read_table(spark, base_dir, "ods_order_master"), ["modified_time"])


def cursor_greatest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest day over the coupon table's three time columns."""
    return ingest.cursor_of(read_table(spark, base_dir, "ods_coupon_use"), COUPON_TIMES)


def preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """First twenty rows the next order increment would append; writes nothing."""
    return ingest.preview(read_table(spark, base_dir, "order_master"),
                          read_table(spark, base_dir, "ods_order_master"))


def ods_current_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest version of each order in the warehouse copy."""
    return versions.latest_versions(read_table(spark, base_dir, "ods_order_master"))


def partition_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct orders and change-day range per load-date partition."""
    return versions.partition_summary(read_table(spark, base_dir, "ods_order_master"))


def load_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source orders the warehouse should hold by its cursor but does not."""
    target = read_table(spark, base_dir, "ods_order_master")
    cursor = ingest.read_cursor(target, ["modified_time"])
    return versions.load_gaps(read_table(spark, base_dir, "order_master"), target, cursor)


def view_sql(spark: SparkSession, base_dir: str, etl_date: str = "20241105",
             view: str = "ods_order_master_view") -> DataFrame:
    """Register the warehouse copy as a session view and query it in SQL text."""
    read_table(spark, base_dir, "ods_order_master").createOrReplaceTempView(view)
    return spark.sql(f"SELECT id, order_sn, modified_time, etl_date FROM {view} "
                     f"WHERE etl_date = :etl_date", args={"etl_date": etl_date})


# --- column functions --------------------------------------------------------------

def date_key(spark: SparkSession, base_dir: str, days: int = -1) -> DataFrame:
    """Creation day of each order shifted by ``days``, as ``yyyyMMdd``."""
    om = read_table(spark, base_dir, "order_master")
    return om.select("id", dates.date_key(F.col("create_time"), days).alias("day_key"))


def int_string_cast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integer amounts parsed from text and rendered back canonically."""
    amount = _amount()
    return _events(spark, base_dir).select("seq", amount.alias("amount"),
                                           text.int_text(amount).alias("amount_text_out"))


def json_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields of log records as text by path: event, device.os, amount."""
    log = mall_log.with_parsed(read_table(spark, base_dir, "mall_log"))
    v = F.col("_v")
    return log.select(*mall_log.KEY_COLS, J.text_at(v, "event").alias("event"),
                      J.text_at(v, "device.os").alias("device_os"),
                      J.text_at(v, "amount", F.col("value")).alias("amount"))


def json_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Member records decoded to typed ``name`` and ``age`` (from name2 and age2)."""
    m = J.with_variant(read_table(spark, base_dir, "member_json"), "payload")
    v = F.col("_v")
    valid = J.root_is_object(v, F.col("payload"))
    return m.select("doc_id", valid.alias("valid"),
                    F.when(valid, J.string_at(v, "name2")).alias("name"),
                    F.when(valid, J.int_at(v, "age2", "int")).alias("age"))


def json_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded member records encoded back under the original field names."""
    d = json_decode(spark, base_dir).where(F.col("valid"))
    return d.select("doc_id", J.encode_object({"name2": F.col("name"), "age2": F.col("age")}).alias("json"))


def assign_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event time of each log record from its epoch-millisecond ``ts``."""
    log = mall_log.with_parsed(read_table(spark, base_dir, "mall_log"))
    et = millis_to_timestamp(J.int_at(F.col("_v"), "ts"))
    return log.select(*mall_log.KEY_COLS, "log_ts", et.alias("event_time"),
                      lag_millis(F.col("log_ts"), et).alias("lag_ms"))


# --- time windows ---------------------------------------------------------------------

def window_tumbling_event(spark: SparkSession, base_dir: str, size: str = "5 seconds") -> DataFrame:
    """Quantity totals in fixed event-time windows over the whole order stream."""
    return windows.time_windows(_events(spark, base_dir), "event_ts", size, aggs=windows.qty_totals())


def window_tumbling_processing(spark: SparkSession, base_dir: str, size: str = "10 seconds") -> DataFrame:
    """Quantity totals in fixed windows of the recorded arrival time."""
    return windows.time_windows(_events(spark, base_dir), "arrival_ts", size, aggs=windows.qty_totals())


def window_sliding(spark: SparkSession, base_dir: str, size: str = "10 seconds",
                   slide: str = "2 seconds") -> DataFrame:
    """Quantity totals in overlapping arrival-time windows."""
    return windows.time_windows(_events(spark, base_dir), "arrival_ts", size, slide,
                                aggs=windows.qty_totals())


def window_session(spark: SparkSession, base_dir: str, gap: str = "10 seconds") -> DataFrame:
    """Unkeyed activity sessions of arrival time split by idle gaps."""
    s = windows.sessions(_events(spark, base_dir), "arrival_ts", gap,
                         aggs=[F.sum("qty").cast("bigint").alias("total_qty")])
    return s.select("session_start", "session_end", "n_rows", "total_qty")


def window_keyed(spark: SparkSession, base_dir: str, size: str = "1 hour") -> DataFrame:
    """Per shop, hourly event-time totals of quantity and parsed amount."""
    ev = _events(spark, base_dir).withColumn("_amount", _amount())
    out = windows.time_windows(ev, "event_ts", size, keys=["shop_id"], aggs=[
        F.count(F.lit(1)).alias("n_rows"), F.sum("qty").cast("bigint").alias("total_qty"),
        F.sum("_amount").cast("bigint").alias("total_amount")])
    return out


def window_reduce(spark: SparkSession, base_dir: str, size: str = "1 minute") -> DataFrame:
    """Per one-minute window, the record with the largest quantity (ties: smallest seq)."""
    return windows.largest_per_window(_events(spark, base_dir), "event_ts", size, by="qty",
                                      tie="seq", carry=["shop_id", "qty"]) \
        .select("window_start", "seq", "shop_id", "qty")


def window_aggregate(spark: SparkSession, base_dir: str, size: str = "1 minute") -> DataFrame:
    """Mean parsed amount per window; the accumulator is (count, sum)."""
    ev = _events(spark, base_dir).withColumn("_amount", _amount())
    return windows.time_windows(ev, "event_ts", size, aggs=[
        F.count(F.lit(1)).alias("n_rows"), F.count("_amount").alias("n_amounts"),
        F.avg(F.col("_amount").cast("double")).alias("avg_amount")])


def window_process(spark: SparkSession, base_dir: str, size: str = "5 seconds") -> DataFrame:
    """Per shop and window: total quantity, window bounds and member seqs."""
    return windows.time_windows(_events(spark, base_dir), "event_ts", size, keys=["shop_id"], aggs=[
        F.sum("qty").cast("bigint").alias("total_qty"),
        F.sort_array(F.collect_list("seq")).alias("members")])


def window_aggregate_process(spark: SparkSession, base_dir: str, size: str = "1 minute") -> DataFrame:
    """Incremental per-window aggregate, then a finishing step with the window context.

    The aggregate (rows, quantity, first and last event time) is mergeable; the
    finish adds the window's length and the quantity rate per second of window.
    """
    agg = windows.time_windows(_events(spark, base_dir), "event_ts", size, aggs=[
        F.count(F.lit(1)).alias("n_rows"), F.sum("qty").cast("bigint").alias("total_qty"),
        F.min("event_ts").alias("first_event"), F.max("event_ts").alias("last_event")])
    seconds = F.unix_seconds("window_end") - F.unix_seconds("window_start")
    return agg.select("window_start", "window_end", "n_rows", "total_qty", "first_event", "last_event",
                      seconds.alias("window_seconds"),
                      (F.col("total_qty") / seconds).alias("qty_per_second"))


def shop_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each shop's closing and lowest balance; redelivered events count once."""
    events = balances.first_deliveries(_events(spark, base_dir))
    return balances.shop_balances(events.withColumn("amount", _amount()))


def unusual_amounts(spark: SparkSession, base_dir: str, factor: float = 10) -> DataFrame:
    """Amounts more than ``factor`` times the median of their hour."""
    return balances.unusual_amounts(_events(spark, base_dir).withColumn("amount", _amount()), factor=factor)


# --- arrival-order windows and watermarks ------------------------------------------------

def window_count_sliding(spark: SparkSession, base_dir: str, size: int = 2, slide: int = 1) -> DataFrame:
    """Every ``slide`` records, the quantity total of the latest ``size`` records."""
    return windows.count_windows(_events(spark, base_dir), ["seq"], size, slide) \
        .select("window_no", "first_seq", "last_seq", "n_rows", "total_qty")


def window_count_tumbling(spark: SparkSession, base_dir: str, size: int = 5) -> DataFrame:
    """Quantity totals of consecutive windows of ``size`` records; a short tail is not emitted."""
    return windows.count_windows(_events(spark, base_dir), ["seq"], size) \
        .select("window_no", "first_seq", "last_seq", "n_rows", "total_qty")


def window_apply(spark: SparkSession, base_dir: str, size: int = 5) -> DataFrame:
    """Each member of each full five-record window as its own row."""
    return windows.count_window_members(_events(spark, base_dir), ["seq"], size) \
        .select("seq", "window_no", "qty")


def window_global_trigger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per shop, totals emitted and cleared on every settle event."""
    return windows.trigger_windows(_events(spark, base_dir), ["seq"], ["shop_id"],
                                   F.col("event_type") == "settle") \
        .select("shop_id", "fire_seq", "n_rows", "total_qty")


def count_window_totals(spark: SparkSession, base_dir: str, size: int = 5) -> DataFrame:
    """Batch form of the amount count window: five parsed amounts per window."""
    ev = _events(spark, base_dir).withColumn("_amount", _amount()).where(F.col("_amount").isNotNull())
    out = windows.count_windows(ev, ["seq"], size, value="_amount", total_name="total")
    return out.select("window_no", "first_seq", "last_seq", "total",
                      text.int_text(F.col("total")).alias("total_text"))


def late_data(spark: SparkSession, base_dir: str, size: str = "1 hour", delay: str = "10 minutes") -> DataFrame:
    """Each event marked on time or late for its window, record by record."""
    return watermark.flag_late(_events(spark, base_dir), "event_ts", "seq", size, delay) \
        .select("seq", "window_start", "late")


def watermark_window_sum(spark: SparkSession, base_dir: str, size: str = "5 seconds",
                         delay: str = "2 seconds") -> DataFrame:
    """Window totals under a bounded out-of-orderness watermark; late records dropped."""
    return watermark.watermark_window_totals(_events(spark, base_dir), "event_ts", "seq", size, delay) \
        .select("window_start", "window_end", "total_qty", "n_rows")


def watermark_monotonic(spark: SparkSession, base_dir: str, size: str = "1 minute") -> DataFrame:
    """Window totals with a watermark that follows the newest event time."""
    return watermark_window_sum(spark, base_dir, size, "0 seconds")


# --- mall log ------------------------------------------------------------------------------

def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "mall_log")


def mall_log_dedupe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mall log without producer-retry copies: the earliest copy per log id."""
    return mall_log.first_copies(mall_log.log_ids(_log(spark, base_dir)))


def mall_log_route_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order-header and order-line facts split out of the mall log."""
    return mall_log.route_facts(_log(spark, base_dir))


def order_log_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders of the log topic and their lines, one row each."""
    return order_log.order_facts(read_table(spark, base_dir, "order_log"))


def order_log_reconcile(spark: SparkSession, base_dir: str, since: str = "20241101") -> DataFrame:
    """Orders on which the log topic and the operational database disagree."""
    return order_log.reconcile(*(read_table(spark, base_dir, name)
                                 for name in ("order_log", "order_master", "order_detail")), since)


def user_sessions(spark: SparkSession, base_dir: str, gap: str = "30 minutes") -> DataFrame:
    """Per user, event-time sessions split by more than ``gap`` of idleness."""
    ok = (mall_log.valid_events(_log(spark, base_dir))
          .select("user_id", "event_time", F.when(F.col("event") == "order", 1).alias("_order")))
    # The sessions scan reads its input several times; parse the log once.
    ok = ok.checkpoint(eager=True)
    s = windows.sessions(ok, "event_time", gap, keys=["user_id"], aggs=[
        F.count("_order").alias("n_orders")])
    return s.select("user_id", "session_start", "session_end",
                    F.col("n_rows").alias("n_events"), "n_orders")


def purchase_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users that went from a page view to the cart, an order and payment, by first day."""
    steps = {"viewed": "page_view", "carted": "add_cart", "ordered": "order", "paid": "pay"}
    ok = mall_log.valid_events(_log(spark, base_dir)).where(F.col("event").isin(*steps.values()))
    # Each step reads the events again; parse the log once.
    return funnel.funnel(ok.select("user_id", "event", "event_time").checkpoint(eager=True), steps)


def hourly_active_users_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct users per event-time hour."""
    ok = mall_log.valid_events(_log(spark, base_dir))
    return sketches.hourly_distinct(ok, "event_time", "user_id")


def order_amount_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate daily median and 95th percentile of order amounts."""
    return sketches.daily_quantiles(_events(spark, base_dir), "event_ts", _amount())


def hourly_top_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three most viewed pages per event-time hour."""
    views = mall_log.page_views(_log(spark, base_dir))
    return sketches.top_n_per_window(views, "event_time", "1 hour", "page", 3)


def hot_users_approx(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Per day, users producing at least ``share`` of the log's records."""
    log = _log(spark, base_dir)
    return sketches.heavy_hitters(log, dates.utc_day_key(F.col("log_ts")), F.col("log_key"), share) \
        .select("day", "user_key", "approx_records", "day_records")
