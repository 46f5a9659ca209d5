"""Jobs that follow single parcels: their record at a point in time, where they lie, and when to fetch them again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.operators import asof, clean, extract, places, ranking, refetch
from landledger.plans import inputs as I
from landledger.plans.inputs import load
from landledger.schemas import DETAIL_FIELDS
from landledger.workspace import checkpointed

VERSION_FIELDS = ["fetched_at", "date4sign", "area", "price", "holder", "approvedby"]


def listing_records_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Each listing row with the detail record as it was known when the listing was fetched.

    Corrections that were fetched later never change a row, so reports on past
    listings can be repeated. Rows without a record at that time stay.
    """
    rows = checkpointed(I.typed_listings(spark, base, cols=("page_id", "fetched_at")).where("link is not null").select(
        "page_id", "row_pos", "link", F.col("fetched_at").alias("listed_at")))
    versions = checkpointed(I.typed_records(I.parsed_details(spark, base)).select("url", "fetch_id", *VERSION_FIELDS))
    held = asof.latest_until(rows.select(F.col("link").alias("key"), F.col("listed_at").alias("at")),
                             versions.select(F.col("url").alias("key"), F.col("fetched_at").alias("at"), F.col("fetch_id").alias("version")))
    known = held.join(versions, F.col("version") == F.col("fetch_id")).select("key", "at", "fetch_id", *VERSION_FIELDS)
    return rows.join(known, (rows["link"] == known["key"]) & (rows["listed_at"] == known["at"]), "left").select(
        "page_id", "row_pos", "link", "listed_at", "fetch_id", *VERSION_FIELDS)


def locate_districts(spark: SparkSession, base: str) -> DataFrame:
    """The district, or at least the city, of every current record, from its location where the district text is not enough."""
    records = I.current_records(I.parsed_details(spark, base)).select("url", "district", "location")
    return places.locate_districts(records, load(spark, base, "districts"))


def plan_refetches(spark: SparkSession, base: str, budget: float | None = None) -> DataFrame:
    """A yearly budget of page fetches shared among the known detail pages, so that the stored records stay current.

    Each page's rate of change comes from its fetches so far; without a
    ``budget`` there is one fetch for each page.
    """
    parsed = I.parsed_details(spark, base, cols=("fetch_id", "url", "fetched_at"))
    texts = clean.fill_missing(extract.detail_slots(parsed, keep=("fetch_id", "url", "fetched_at")))
    content = F.sha2(F.to_json(F.array(*DETAIL_FIELDS)), 256)
    fetches = checkpointed(ranking.number_rows(texts.select("url", "fetched_at", "fetch_id", content.alias("content")), ["url"],
                                               [F.col("fetched_at").asc(), F.col("fetch_id").asc()], name="n"))
    before = fetches.select("url", (F.col("n") + 1).alias("n"), F.col("fetched_at").alias("_at"), F.col("content").alias("_content"))
    years = F.expr("timestampdiff(MICROSECOND, _at, fetched_at)") / F.lit(365 * 86_400e6)
    return refetch.plan_refetches(fetches.join(before, ["url", "n"], "left").select(
        "url", years.alias("years"), (F.col("content") != F.col("_content")).alias("changed")), budget)
