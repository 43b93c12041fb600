"""Orders of the log topic with their lists of lines, and how they compare with the database.

A record's ``value`` is a JSON text such as ``{"event": "order", "ts": epoch ms,
"order_sn", "customer_id", "order_money", "shipping_fee", "lines": [{"product_id",
"product_cnt", "product_price"}, ...]}``. Producers retry, so the same text can arrive
several times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstar.functions import json as J
from loadstar.functions.eventtime import millis_to_timestamp

MONEY = "decimal(18,2)"


def _money(v: Column, path: str) -> Column:
    """A JSON number, or decimal text, rounded half up to two decimals; NULL otherwise."""
    text = J.string_at(v, path)
    return F.coalesce(F.when(J.is_number(v, path), F.try_variant_get(v, f"$.{path}", MONEY)),
                      F.when(text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), text.try_cast(MONEY)))


def orders(records: DataFrame) -> DataFrame:
    """One row for each order record, retries counted once, with its lines as ``lines``.

    Left out are texts that aren't JSON objects, other events, and records whose ``order_sn``
    isn't a string. ``lines`` holds the list's elements; it is empty if the list is
    missing, null or something else.
    """
    v = F.col("_v")
    parsed = J.with_variant(records.select("value").distinct(), "value")
    elements = F.coalesce(F.try_variant_get(v, "$.lines", "array<variant>"), F.array().cast("array<variant>"))
    is_order = J.root_is_object(v, F.col("value")) & (J.string_at(v, "event") == "order")
    return parsed.where(is_order & J.string_at(v, "order_sn").isNotNull()).select(
        J.string_at(v, "order_sn").alias("order_sn"), J.string_at(v, "log_id").alias("log_id"),
        J.int_at(v, "customer_id").alias("customer_id"), millis_to_timestamp(J.int_at(v, "ts")).alias("event_time"),
        _money(v, "order_money").alias("order_money"), _money(v, "shipping_fee").alias("shipping_fee"),
        elements.alias("lines"))


def order_facts(records: DataFrame) -> DataFrame:
    """A row for each order (``line_no`` 0) and for each of its lines, numbered from 1.

    An order's row has ``customer_id, order_money, shipping_fee``, a line's row has
    ``product_id, product_cnt, product_price``. List elements that aren't objects are no
    lines, but keep their number.
    """
    line = F.col("line")
    # One pass: the order itself goes before its lines.
    head = F.array(F.parse_json(F.lit("null")))
    rows = orders(records).select("*", F.posexplode(F.concat(head, "lines")).alias("line_no", "line"))
    is_line = F.col("line_no") > 0

    def of(lines: bool, value: Column | str) -> Column:
        return F.when(is_line if lines else ~is_line, F.col(value) if isinstance(value, str) else value)

    return rows.where(~is_line | F.schema_of_variant(line).startswith("OBJECT")).select(
        "order_sn", "log_id", "line_no", "event_time",
        *(of(False, c).alias(c) for c in ("customer_id", "order_money", "shipping_fee")),
        of(True, J.int_at(line, "product_id")).alias("product_id"),
        of(True, J.int_at(line, "product_cnt")).alias("product_cnt"),
        of(True, _money(line, "product_price")).alias("product_price"))


def reconcile(records: DataFrame, order_master: DataFrame, order_detail: DataFrame, since: str) -> DataFrame:
    """Orders whose number of rows, of lines or total money differ between log and database.

    The database side has the orders created from ``since`` on, a time as text, and
    their lines. Everything is added up by ``order_sn`` in one aggregation.
    """
    none, one = F.lit(0), F.lit(1)

    def side(df: DataFrame, log_orders=none, db_orders=none, log_lines=none, db_lines=none, log_money=None,
             db_money=None) -> DataFrame:
        counts = {"log_orders": log_orders, "db_orders": db_orders, "log_lines": log_lines, "db_lines": db_lines}
        money = {"log_money": log_money, "db_money": db_money}
        return df.select("order_sn", *(c.cast("long").alias(name) for name, c in counts.items()),
                         *((F.lit(None) if c is None else c).cast(MONEY).alias(name) for name, c in money.items()))

    is_line = F.col("line_no") > 0
    log = side(order_facts(records), log_orders=(~is_line).cast("int"), log_lines=is_line.cast("int"),
               log_money=F.col("order_money"))
    recent = order_master.where(F.col("create_time") >= since)
    rows = log.unionByName(side(recent, db_orders=one, db_money=F.col("order_money"))) \
        .unionByName(side(order_detail, db_lines=one))
    totals = rows.groupBy("order_sn").agg(*(F.sum(c).alias(c) for c in rows.columns if c != "order_sn"))
    known = totals.withColumn("db_lines", F.when(F.col("db_orders") > 0, F.col("db_lines")).otherwise(0))
    same = F.lit(True)
    for what in ("orders", "lines", "money"):
        same = same & F.col(f"log_{what}").eqNullSafe(F.col(f"db_{what}"))
    return known.where(~same)
