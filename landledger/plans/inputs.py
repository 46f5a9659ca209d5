"""Inputs shared by the jobs: tables of a folder, parsed pages, typed and current records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.operators import clean, extract, latest, matching
from landledger.sources import codes, searches
from landledger.workspace import checkpointed, table


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    return table(spark, base, name)


def district_scope(spark, base) -> DataFrame:
    return codes.district_scope(load(spark, base, "districts"))


def category_scope(spark, base) -> DataFrame:
    return codes.category_scope(load(spark, base, "land_codes"))


def typed_searches(spark, base) -> DataFrame:
    return searches.read_searches(load(spark, base, "searches"))


def search_plans(spark, base) -> DataFrame:
    """Non-empty saved searches with the names each reaches, checkpointed once.

    The plans hold one row per search and are read several times (size check,
    key kinds, the join itself), so they are computed once and kept in the
    shared checkpoint folder.
    """
    return checkpointed(
        matching.search_plans(typed_searches(spark, base), district_scope(spark, base), category_scope(spark, base))
    )


def typed_feed(spark, base) -> DataFrame:
    """Every exported record, repeats kept, typed (with feed_file and exported_at)."""
    return clean.type_feed_records(load(spark, base, "record_feed"), keep=("feed_file", "exported_at"))


def current_feed(spark, base) -> DataFrame:
    """Exported records, one per url (latest export, then greatest feed file), typed."""
    feed = latest.latest_feed_records(load(spark, base, "record_feed"))
    return clean.type_feed_records(feed, keep=("feed_file", "exported_at"))


def parsed_details(spark, base, cols=("fetch_id", "url", "fetched_at", "status")) -> DataFrame:
    return extract.parse_detail_pages(load(spark, base, "detail_pages").select(*cols, "html"))


def parsed_listings(spark, base, cols=("page_id",), where: str | None = None) -> DataFrame:
    pages = load(spark, base, "listing_pages")
    if where:
        pages = pages.where(where)
    return extract.parse_listing_pages(pages.select(*cols, "html"))


def raw_details(parsed: DataFrame) -> DataFrame:
    return extract.detail_slots(parsed, keep=("fetch_id", "url"))


def typed_records(parsed: DataFrame) -> DataFrame:
    return clean.to_typed_records(parsed, keep=("fetch_id", "fetched_at"))


def current_records(parsed: DataFrame) -> DataFrame:
    return latest.latest_records(typed_records(parsed))


def raw_listings(spark, base, cols=("page_id",), where: str | None = None) -> DataFrame:
    """extract_listings rows: raw fields, ``cells_ok`` and the requested page columns."""
    parsed = parsed_listings(spark, base, cols, where)
    rows = extract.listing_rows(parsed, list(cols))
    cells = extract.unpacked_cells()
    return rows.select(
        *cols,
        F.col("r.row_pos").alias("row_pos"),
        F.coalesce(F.col("r.serial"), F.lit("")).alias("serial_number"),
        cells[0],
        extract.anchor_label().alias("location"),
        extract.absolute_link().alias("link"),
        *cells[1:],
    )


def typed_listings(spark, base, cols=("page_id",), where: str | None = None) -> DataFrame:
    rows = raw_listings(spark, base, cols, where)
    return clean.to_typed_listings(rows, keep=tuple(cols) + ("row_pos",))
