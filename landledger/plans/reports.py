"""Crawl health reports over the stored pages.

* ``hot_parcels`` - the parcels linked from the most result rows. A few hot
  parcels can dominate the listings; knowing them explains skew in every
  join on the link and shows which searches overlap.
* ``listing_record_coverage`` - per district and signing month, how many
  listing rows have a usable detail record and how many disagree with it, to
  watch extraction and crawl quality over time.

Both aggregate with partial (map-side) aggregation first, so a hot parcel
or district sends one row per map task to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landledger.plans import inputs as I
from landledger.workspace import checkpointed


def hot_parcels(spark: SparkSession, base: str, top: int = 100) -> DataFrame:
    """The ``top`` detail links carried by the most listing rows of successful result pages.

    Per link: listing rows, distinct saved searches and pages showing it, and
    its share of all such rows. Ranked by rows (descending), then link.
    """
    rows = I.raw_listings(spark, base, cols=("page_id", "search_id"), where="status = 200").where(
        F.col("link") != ""
    )
    # The per-link counts feed both the grand total and the top-k, so they are
    # stored once: reading them twice is far cheaper than parsing the pages twice.
    per_link = checkpointed(rows.groupBy("link").agg(
        F.count(F.lit(1)).alias("n_listing_rows"),
        F.count_distinct("search_id").alias("n_searches"),
        F.count_distinct("page_id").alias("n_pages"),
    ))
    order = [F.col("n_listing_rows").desc(), F.col("link").asc()]
    # The grand total is a scalar subquery, so no row is paired with a copy of it.
    total = per_link.agg(F.sum("n_listing_rows")).scalar()
    # A top-k report: only ``top`` rows reach the ranking window.
    best = per_link.orderBy(*order).limit(top)
    return best.select(
        "link", "n_listing_rows", "n_searches", "n_pages",
        F.round(F.col("n_listing_rows") / total, 6).alias("share"),
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
    )


def listing_record_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per listing district and signing month: rows, rows with a current record, rows disagreeing with it.

    Listing rows are the typed rows of successful result pages, every fetch
    kept. A row disagrees when its area, use, supply or date is given and the
    record's value is missing or different.
    """
    rows = I.typed_listings(spark, base, cols=("page_id",), where="status = 200")
    rec = I.current_records(I.parsed_details(spark, base)).select(
        "url", F.col("area").alias("r_area"), F.col("use").alias("r_use"),
        F.col("supply").alias("r_supply"), F.col("date4sign").alias("r_date"),
    )
    j = rows.join(rec, rows["link"] == rec["url"], "left")

    def differs(listing, record):
        return F.col(listing).isNotNull() & (F.col(record).isNull() | (F.col(listing) != F.col(record)))

    linked = F.col("url").isNotNull()
    mismatch = linked & (differs("area", "r_area") | differs("use", "r_use") | differs("supply", "r_supply")
                         | differs("date", "r_date"))
    return j.groupBy(
        "district", F.date_trunc("month", "date").cast("date").alias("sign_month")
    ).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(linked, 1)).alias("n_linked"),
        F.count(F.when(mismatch, 1)).alias("n_mismatched"),
    )


def search_result_changes(spark: SparkSession, base: str) -> DataFrame:
    """Per saved search, the links that entered or left its results between fetches of the same result pages.

    Only result pages fetched more than once are compared. Their latest
    fetch is the current crawl and every earlier fetch the previous one; a
    link is ``entered`` when some current page of the search shows it and no
    earlier fetch of those pages did, and ``left`` the other way round. A link
    moving from one page of a search to another is no change. Everything is
    grouped aggregation, so a hot search or link is combined map-side.
    """
    pages = I.load(spark, base, "listing_pages").where(
        "status = 200 and search_id is not null and page_no is not null"
    ).select("search_id", "page_no", "page_id", "fetched_at")
    fetches = pages.groupBy("search_id", "page_no").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("current_page_id"),
    ).where("n_fetches > 1")
    rows = I.raw_listings(spark, base, cols=("page_id", "search_id", "page_no"),
                          where="status = 200 and search_id is not null and page_no is not null").where(
        F.col("link") != ""
    )
    tagged = rows.join(fetches, ["search_id", "page_no"]).select(
        "search_id", "link", (F.col("page_id") == F.col("current_page_id")).alias("is_current")
    )
    seen = tagged.groupBy("search_id", "link").agg(
        F.max(F.col("is_current").cast("int")).alias("now"),
        F.max((~F.col("is_current")).cast("int")).alias("before"),
    )
    change = F.when((F.col("now") == 1) & (F.col("before") == 0), F.lit("entered")).when(
        (F.col("now") == 0) & (F.col("before") == 1), F.lit("left")
    )
    return seen.select("search_id", "link", change.alias("change")).where(F.col("change").isNotNull())
