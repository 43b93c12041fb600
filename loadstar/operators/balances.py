"""Balances of shops, and amounts far above the usual, on the order stream."""

from __future__ import annotations

from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstar.operators.accumulators import Accumulator, accumulate, apply_to_windows


class Low(NamedTuple):
    """The least balance of a stretch of events, and the first event after which it was that low."""

    balance: int
    seq: int


class Stretch(NamedTuple):
    """What a stretch of events does to a balance.

    ``total`` and ``floating`` are relative to the balance before it, until the first
    settlement; ``fixed`` and, once ``settled``, ``total`` are balances.
    """

    events: int = 0
    settled: bool = False
    total: int = 0
    floating: Low | None = None
    fixed: Low | None = None


def _lower(first: Low | None, then: Low | None) -> Low | None:
    return first if then is None or first is not None and first.balance <= then.balance else then


def merge(first: Stretch, then: Stretch) -> Stretch:
    """Both stretches as one."""
    moved = then.floating and Low(first.total + then.floating.balance, then.floating.seq)
    total = then.total if then.settled else first.total + then.total
    if first.settled:
        return Stretch(first.events + then.events, True, total, first.floating,
                       _lower(_lower(first.fixed, moved), then.fixed))
    return Stretch(first.events + then.events, then.settled, total, _lower(first.floating, moved), then.fixed)


def add(stretch: Stretch, event: dict) -> Stretch:
    kind, seq, amount = event["event_type"], event["seq"], event["amount"] or 0
    if kind == "settle":
        return merge(stretch, Stretch(1, True, 0, None, Low(0, seq)))
    change = {"pay": amount, "refund": -amount}.get(kind, 0)
    return merge(stretch, Stretch(1, False, change, Low(change, seq)))


def balances(stretch: Stretch) -> tuple[int, int, int, int | None]:
    """Results for a balance that starts at 0."""
    lowest = _lower(_lower(Low(0, None), stretch.floating), stretch.fixed)
    return stretch.events, stretch.total, *lowest


def shop_balances(events: DataFrame) -> DataFrame:
    """``shop_id, n_events, closing_balance, lowest_balance, lowest_seq`` of each shop.

    Takes ``shop_id, seq, event_type, amount``, with one row for each event. Payments add to a balance,
    refunds take from it, and a settlement clears it.
    """
    return accumulate(events.select("shop_id", "seq", "event_type", "amount"), ["shop_id"], "seq",
                      Accumulator(Stretch, add, merge, balances),
                      "n_events long, closing_balance long, lowest_balance long, lowest_seq long")


def first_deliveries(events: DataFrame, order: str = "seq", arrival: str = "arrival_ts") -> DataFrame:
    """Drop redeliveries: rows equal in all but ``order`` and ``arrival`` keep the smallest ``order``."""
    same = [c for c in events.columns if c not in (order, arrival)]
    return events.groupBy(*same).agg(F.min(order).alias(order))


def unusual_amounts(events: DataFrame, size: str = "1 hour", factor: float = 10) -> DataFrame:
    """Rows of ``seq, event_ts, amount`` whose amount is more than ``factor`` times their window's median."""
    def above(window: pd.DataFrame) -> pd.DataFrame:
        median = float(window["amount"].median())
        found = window[window["amount"] > factor * median]
        return found[["seq", "window_start", "amount"]].assign(median=median)

    rows = events.where("amount IS NOT NULL").select("seq", "event_ts", "amount")
    return apply_to_windows(rows, "event_ts", size, above, "seq long, window_start timestamp, amount long, median double")
