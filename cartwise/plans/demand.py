"""How many items of each product category households will buy in the coming weeks."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORY = "group_at_prod_id"
SPANS = (1, 4, 13, 26)
ORIGINS = 26


def weekly_items(purchases: DataFrame, products: DataFrame, current: DataFrame) -> DataFrame:
    """Items bought per category and week (its Monday); lines without a dated trip or a category are left out."""
    known = products.where(F.col(CATEGORY).isNotNull()).select("prod_id", CATEGORY)
    trips = current.where(F.col("trip_date").isNotNull()).select("tc_id", F.date_trunc("week", "trip_date").cast("date").alias("week_start"))
    # lines are summed per trip and product before they meet the trips
    lines = purchases.groupBy("tc_id", "prod_id").agg(F.sum("quantity_at_tc_prod_id").alias("items"))
    joined = lines.join(known, "prod_id").join(trips, "tc_id")
    return joined.groupBy(CATEGORY, "week_start").agg(F.coalesce(F.sum("items"), F.lit(0)).alias("items"))


def forecast(history: np.ndarray, weeks: int, spans: tuple[int, ...] = SPANS, origins: int = ORIGINS) -> float:
    """The level to expect in each of the next ``weeks``: the mean of the last weeks of ``history``.

    How many weeks are averaged is learned: the span that would have been
    nearest to what followed, over the latest ``origins`` weeks.
    """
    if not len(history):
        return 0.0
    totals = np.concatenate(([0], np.cumsum(history, dtype=float)))

    def level(end: int, span: int) -> float:
        return (totals[end] - totals[max(0, end - span)]) / min(span, end)

    past = range(max(1, len(history) - weeks - origins + 1), len(history) - weeks + 1)
    errors = {span: sum(np.abs(history[o : o + weeks] - level(o, span)).sum() for o in past) for span in spans}
    best = min(sorted(spans, reverse=True), key=errors.get)
    return max(0.0, level(len(history), best))


def category_demand_forecast(purchases: DataFrame, products: DataFrame, current: DataFrame, weeks: int = 4) -> DataFrame:
    """Items per category in the last ``weeks`` whole weeks, as a test, and a forecast for as many to come.

    ``naive_items`` repeats the last week known before the test or before the
    coming weeks; ``forecast_items`` is learned from the same weeks.  Each
    category's series of weekly totals is forecast in a task of its own.
    """
    weekly = weekly_items(purchases, products, current)
    latest = current.agg(F.max("trip_date").alias("_latest"))  # one row
    begin = weekly.agg(F.min("week_start").alias("_begin"))  # one row
    series = weekly.crossJoin(F.broadcast(latest)).crossJoin(F.broadcast(begin))

    def predict(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        begin = rows["_begin"].iloc[0]
        after = rows["_latest"].iloc[0] + dt.timedelta(days=1)
        coming = after - dt.timedelta(days=after.weekday())  # the Monday after the last whole week
        known = max(0, (coming - begin).days // 7)
        items = np.zeros(known, np.int64)
        for week, n in zip(rows["week_start"], rows["items"]):
            if week < coming:
                items[(week - begin).days // 7] = n
        result = []
        for is_test, first in ((True, coming - dt.timedelta(weeks=weeks)), (False, coming)):
            past = items[: max(0, (first - begin).days // 7)]
            naive, expected = int(past[-1]) if len(past) else 0, forecast(past, weeks)
            for step in range(weeks):
                week = first + dt.timedelta(weeks=step)
                place = (week - begin).days // 7
                n = (int(items[place]) if 0 <= place < known else 0) if is_test else None
                result.append((key[0], week, is_test, n, naive, expected))
        frame = pd.DataFrame(result, columns=[CATEGORY, "week_start", "is_test", "n_items", "naive_items", "forecast_items"])
        return frame.astype({"n_items": "Int64"})

    return series.groupBy(CATEGORY).applyInPandas(
        predict, f"{CATEGORY} string, week_start date, is_test boolean, n_items bigint, naive_items bigint, forecast_items double"
    )
