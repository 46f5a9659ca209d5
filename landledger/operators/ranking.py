"""Ordering, numbering, paging and result caps.

Numbering rows in order never moves a whole group - or the whole table - into
one task. The input is materialised once, range-partitioned on (group,
order) and sorted within partitions, so a hot group is spread over many
partitions. Each row gets a position inside its partition; a small table of
per-(partition, group) counts gives each partition's offset, and a join
(broadcast by adaptive execution once it has measured the table) adds it. A
hot search holding a third of all matches is numbered by many tasks at once.
The matches of saved searches are numbered where they are found, since there
are far more of them than records.

Every order ends with a unique key, so numbering is stable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landledger.operators import matching
from landledger.workspace import checkpointed

def number_rows(df: DataFrame, by: list[str], order: list[Column], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... within each ``by`` group in ``order`` (a total order)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in by] + list(order)
    # Range partitioning samples its input in a job of its own; materialise the
    # input once so that sampling and numbering do not both recompute it.
    df = checkpointed(df)
    # The boundaries come from a random sample, so partitioning twice can give two
    # different layouts. The rows are stored with their partition and row ids, and
    # both the count branch and the numbering branch read that one copy.
    tagged = checkpointed(
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    stats = tagged.groupBy("_pid", *by).agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = (Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    stats = stats.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    # One row per (partition, group): adaptive execution measures it and
    # broadcasts it; counting it first would shuffle every row an extra time.
    stats = stats.select([F.col(c).alias(f"_s{c}") for c in stats.columns])
    cond = tagged["_pid"] == stats["_s_pid"]
    for c in by:
        cond = cond & tagged[c].eqNullSafe(stats[f"_s{c}"])
    out = tagged.join(stats, cond)
    rank = (F.col("_s_before") + F.col("_mid") - F.col("_s_first") + 1).cast("bigint")
    return out.withColumn(name, rank).drop(*stats.columns, "_pid", "_mid")


def date_order(ascending: bool = False, col: str = "date4sign", key: str = "url") -> list[Column]:
    c = F.col(col)
    return [c.asc_nulls_last() if ascending else c.desc_nulls_last(), F.col(key).asc()]


def sort_by_date(records: DataFrame, ascending: bool = False, col: str = "date4sign", key: str = "url") -> DataFrame:
    """All records, latest signing date first (nulls last), with a dense rank."""
    return number_rows(records, [], date_order(ascending, col, key))


def sort_by_time(records: DataFrame, time_col: str = "exported_at", ascending: bool = False,
                 key: str = "url") -> DataFrame:
    """All records by a named time column (nulls last), with a dense rank."""
    return number_rows(records, [], date_order(ascending, time_col, key))


def get_page(records: DataFrame, order: list[Column], page_no: int = 3, page_size: int = 30,
             day: Column | None = None) -> DataFrame:
    """Rows ranked ``(page_no - 1) * page_size < rank <= page_no * page_size``.

    When the order leads with a date descending, pass it as ``day``: only the
    days that can reach the page are numbered. No step gathers the top rows of
    every input partition into one task.
    """
    lo, hi = (page_no - 1) * page_size, page_no * page_size
    if day is not None:
        records = leading_candidates(records, [], day, hi)
    ranked = number_rows(records, [], order)
    return ranked.where((F.col("rank") > lo) & (F.col("rank") <= hi))


def number_results(records: DataFrame, plans: DataFrame, page_size: int = 30, max_pages: int | None = None,
                   date_col: str = "date4sign", time_col: str = "exported_at", key: str = "url") -> DataFrame:
    """Every match of every search (see ``matching.search_many``) with its serial number and result page.

    Date searches order by ``date_col``, time searches by ``time_col``, both
    descending with nulls last, then by ``key``. With ``max_pages``, matches
    that cannot be on the first ``max_pages`` pages may be left out early.

    There are far more matches than records and searches, so matches are never
    shuffled or stored. The records are put in order and cut into blocks, and
    the searches are matched block by block; a small table of matches per block
    and search tells where each block goes on counting.
    """
    limit = None if max_pages is None else max_pages * page_size
    by_date, by_time = (
        _number_matches(records, plans.where(F.col("sort") == sort), date_order(False, col, key), limit)
        for sort, col in (("date", date_col), ("time", time_col)))
    return by_date.unionByName(by_time).withColumn("serial_number", F.col("serial_number").cast("int")).withColumn(
        "page_no", F.ceil(F.col("serial_number") / F.lit(page_size)).cast("int")
    )


def _number_matches(records: DataFrame, plans: DataFrame, order: list[Column], limit: int | None) -> DataFrame:
    ranked = checkpointed(number_rows(records, [], order, name="_rank"))
    n_records = ranked.count()
    n = matching.match_tasks(n_records, plans)
    blocks = ranked.withColumn("_block", F.floor((F.col("_rank") - 1) * n / max(n_records, 1)).cast("int")).repartition(n, "_block")
    # The records are dealt by block, so grouping by block and search moves nothing.
    counts = checkpointed(matching.search_many(blocks.select(*matching.RECORD_COLUMNS, "_block"), plans, search_cols=("search_id",)).groupBy(
        "_block", "search_id").agg(F.count(F.lit(1)).alias("_n")))
    earlier = Window.partitionBy("search_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_block", "search_id", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n"))
    if limit is None:
        matches = matching.search_many(blocks, plans, search_cols=("search_id",))
    else:
        starts = starts.where(F.col("_n") < limit)
        last = starts.groupBy("search_id").agg(F.max("_block").alias("_last"))
        matches = matching.search_many(blocks, checkpointed(plans.join(last, "search_id")), search_cols=("search_id", "_last")).where(
            "_block <= _last").drop("_last")
    # Each block's start is a row before its first match.
    rows = matches.withColumn("_n", F.lit(1).cast("bigint")).unionByName(
        starts.withColumn("_rank", F.lit(0).cast("bigint")).repartition(n, "_block"), allowMissingColumns=True)
    so_far = Window.partitionBy("_block", "search_id").orderBy("_rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("serial_number", F.sum("_n").over(so_far)).where("_rank > 0").drop("_block", "_rank", "_n")


def leading_candidates(df: DataFrame, by: list[str], day: Column, limit: int) -> DataFrame:
    """The rows that can rank within the first ``limit`` of their ``by`` group, and possibly a few more.

    The order must lead with ``day`` descending (nulls last). Rows are counted
    per group and day, a table of groups × days; a day is kept when fewer than
    ``limit`` rows of its group come before it, since every row ranked ahead of
    a kept row lies in a kept day. Numbering only the kept rows therefore gives
    the same first ``limit`` ranks, and a hot group is cut down before any of
    its rows is shuffled for numbering.
    """
    keyed = df.withColumn("_day", day)
    per_day = keyed.groupBy(*by, "_day").agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))).orderBy(
        F.col("_day").desc_nulls_last()
    ).rowsBetween(Window.unboundedPreceding, -1)
    kept = per_day.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).where(
        F.col("_before") < limit
    ).select(*[F.col(c).alias(f"_k_{c}") for c in by], F.col("_day").alias("_k_day"))
    cond = keyed["_day"].eqNullSafe(kept["_k_day"])
    for c in by:
        cond = cond & (keyed[c] == kept[f"_k_{c}"])
    return keyed.join(kept, cond, "left_semi").drop("_day")


def cap_results(numbered: DataFrame, max_pages: int | None = 200) -> DataFrame:
    """Only the matches on the first ``max_pages`` result pages; ``None`` lifts the cap."""
    return numbered if max_pages is None else numbered.where(F.col("page_no") <= max_pages)


def count_pages(matches: DataFrame, searches: DataFrame, page_size: int = 30, cap: int = 200) -> DataFrame:
    """Per search: matches, total pages (at least one), reachable pages and truncation."""
    counts = matches.groupBy("search_id").agg(F.count(F.lit(1)).alias("n_matches"))
    df = searches.select("search_id").join(counts, "search_id", "left").fillna(0, ["n_matches"])
    total = F.greatest(F.ceil(F.col("n_matches") / F.lit(page_size)), F.lit(1)).cast("int")
    return df.select(
        "search_id",
        F.col("n_matches").cast("bigint").alias("n_matches"),
        total.alias("total_pages"),
        F.least(total, F.lit(cap)).cast("int").alias("reachable_pages"),
        (total > F.lit(cap)).alias("truncated"),
    )


def page_numbers(total: Column, cap: int | None = 200) -> Column:
    """Pages 1..min(total, cap); none when the total is 0 or missing."""
    top = total if cap is None else F.least(total, F.lit(cap))
    return F.when(top >= 1, F.sequence(F.lit(1), top)).otherwise(F.array().cast("array<int>"))
