"""How often to fetch each page again, from how often it was seen to change.

A page changes at a constant rate of its own. Fetches tell only whether it
changed between them, at irregular intervals, so the rate is the most likely
one for what was seen. A budget of visits is then shared out so that the stored
copies are current for as much of the time as possible: at the best plan, one
more visit is worth the same at every page that is visited at all, and that
worth is found by narrowing it down over the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.workspace import checkpointed, ship_code

TRIED = 8


def likely_rates(changed: list[np.ndarray], unchanged: np.ndarray) -> np.ndarray:
    """The most likely changes a year of each page, from the lengths of its changed and the sum of its other intervals."""
    counts = np.array([len(c) for c in changed])
    starts, flat = np.cumsum(counts) - counts, np.concatenate(changed)
    # At the best rate the sum of t / (exp(rate * t) - 1) over changed intervals equals the unchanged time.
    low, high = counts / (unchanged + np.add.reduceat(flat, starts) / 2), counts / unchanged
    for _ in range(60):
        middle = (low + high) / 2
        above = np.add.reduceat(flat / np.expm1(np.minimum(np.repeat(middle, counts) * flat, 700)), starts) > unchanged
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return (low + high) / 2


def visits_at(worth: float, rate: np.ndarray) -> np.ndarray:
    """Visits a year of each page at which one more adds ``worth`` to the time that its copy is current."""
    wanted = worth * rate
    low, high = np.zeros(len(rate)), np.full(len(rate), 64.0)
    for _ in range(60):
        x = (low + high) / 2  # changes between two visits
        gain = np.where(x < 1e-3, x * x * (0.5 - x / 3 + x * x / 8), -np.expm1(-x) - x * np.exp(-x))
        low, high = np.where(gain < wanted, x, low), np.where(gain < wanted, high, x)
    return np.where(wanted < 1, rate / np.maximum(high, 1e-300), 0.0)


def change_rates(intervals: DataFrame) -> DataFrame:
    """``(url, n_changes, rate)`` from ``intervals(url, years, changed)``; null ``years`` name a page without an interval.

    Every page also gets two imagined intervals of a year, one changed and one
    not, so that few fetches never give extreme rates. The intervals of one page
    are handled together; there are as many as it was fetched.
    """
    ship_code()
    changed = F.coalesce(F.col("changed") & (F.col("years") > 0), F.lit(False))
    pages = intervals.groupBy("url").agg(
        F.collect_list(F.when(changed, F.col("years"))).alias("changed"),
        F.coalesce(F.sum(F.when(~changed, F.col("years"))), F.lit(0.0)).alias("unchanged"))

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                lists = [np.array([1.0, *c]) for c in batch.column("changed").to_pylist()]
                rates = likely_rates(lists, batch.column("unchanged").to_numpy() + 1.0)
                yield pa.record_batch([batch.column("url"), pa.array([len(c) - 1 for c in lists], pa.int64()), pa.array(rates)],
                                      ["url", "n_changes", "rate"])

    return pages.mapInArrow(estimate, "url string, n_changes long, rate double")


def share_visits(rates: DataFrame, budget: float | None = None) -> DataFrame:
    """Add ``visits`` to ``rates(url, rate)``: a plan of ``budget`` visits a year, by default one for each page."""
    ship_code()
    n, least, most = rates.agg(F.count(F.lit(1)), F.min("rate"), F.max("rate")).first()
    if not n:
        return rates.withColumn("visits", F.lit(0.0))
    budget = float(n if budget is None else budget)
    if budget <= 0:
        return rates.withColumn("visits", F.lit(0.0))

    def totals(worths: np.ndarray) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rate = batch.column("rate").to_numpy()
                yield pa.record_batch([pa.array(range(len(worths)), pa.int32()), pa.array([visits_at(w, rate).sum() for w in worths])],
                                      ["i", "visits"])

        found = {r[0]: r[1] for r in rates.select("rate").mapInArrow(add, "i int, visits double").groupBy("i").agg(F.sum("visits")).collect()}
        return np.array([found[i] for i in range(len(worths))])

    # More visits are worth less. None is worth more than the whole time between two changes of the steadiest page.
    low, high = min(1 / most, (n / budget) ** 2 * least) * 1e-9, 1 / least
    while high / low > 1 + 1e-10:
        worths = np.geomspace(low, high, TRIED)
        place = int(np.clip((totals(worths) >= budget).sum(), 1, TRIED - 1))
        low, high = worths[place - 1], worths[place]
    scale = budget / totals(np.array([low]))[0]

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            visits = visits_at(low, batch.column("rate").to_numpy()) * scale
            yield pa.record_batch([*batch.columns, pa.array(visits)], [*batch.schema.names, "visits"])

    return rates.mapInArrow(plan, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rates.schema) + ", visits double")


def plan_refetches(intervals: DataFrame, budget: float | None = None) -> DataFrame:
    """``(url, n_changes, rate, visits)`` for each page of ``intervals(url, years, changed)``."""
    return share_visits(checkpointed(change_rates(intervals)), budget)
