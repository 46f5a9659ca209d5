"""Latest-wins de-duplication of fetches, listings and records.

"One row per key, the latest wins" is an aggregation with ``max_by`` over a
struct ordering key, not a window: the partial aggregate runs before the
shuffle, so a key fetched millions of times sends one row per map task, and
a hot key cannot overload a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: list[str], order: list[Column | str], count_as: str | None = None) -> DataFrame:
    """One row per ``keys`` (NULLs form their own group): the row greatest in ``order``.

    ``order`` must make rows unique within a key, or name only columns on which
    tied rows are interchangeable. ``count_as`` adds the number of rows per key.
    """
    payload = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    aggs = [F.max_by(F.struct(*payload), ordering).alias("_w")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    extra = [count_as] if count_as else []
    return out.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in payload], *extra)


def latest_feed_records(feed: DataFrame) -> DataFrame:
    """Exported records reduced to one per url: latest export, then greatest feed file."""
    return latest_by(feed, ["url"], ["exported_at", "feed_file"])


def latest_records(records: DataFrame, time_col: str = "fetched_at", id_col: str = "fetch_id") -> DataFrame:
    """Detail records reduced to one per url: latest fetch, ties by the greater fetch id."""
    return latest_by(records, ["url"], [time_col, id_col])
