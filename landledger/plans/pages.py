"""Jobs over the stored listing and detail pages: extraction, cleaning and page reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.operators import clean, extract, latest, ranking
from landledger.operators.filters import filter_domains as keep_domains
from landledger.plans import inputs as I
from landledger.plans.inputs import load
from landledger.schemas import DETAIL_FIELDS, MILESTONE_FIELDS
from landledger.sources import pages as P
from landledger.workspace import run_dir


def read_pages(spark: SparkSession, base: str) -> DataFrame:
    """All stored pages of both kinds as one page table."""
    return P.read_pages(load(spark, base, "listing_pages"), load(spark, base, "detail_pages"))


def with_host(spark: SparkSession, base: str) -> DataFrame:
    """Each stored page's host, its archive key."""
    return read_pages(spark, base).select("kind", "id", "url", P.host_of("url").alias("host"))


def archive_pages(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Every fetch archived by host and fetch date, read back.

    ``path`` is the archive; running the job again on it adds only fetches it
    does not hold yet. Without ``path`` a fresh archive is started.
    """
    path = path or run_dir(spark, "archive_pages") + "/archive"
    return P.archive_pages(read_pages(spark, base), path).select("kind", "id", "url", "host", "fetch_date", "html")


def filter_domains(spark: SparkSession, base: str, domains=("portal.example",)) -> DataFrame:
    """Stored detail pages on an allowed domain or a subdomain of it."""
    d = load(spark, base, "detail_pages").select("fetch_id", "url", P.host_of("url").alias("host"))
    return keep_domains(d, list(domains))


# ---------------------------------------------------------------- listing pages


def extract_listings(spark: SparkSession, base: str) -> DataFrame:
    """Every grid row of every listing page as the raw listing fields plus ``cells_ok``."""
    return I.raw_listings(spark, base)


def anchor_label(spark: SparkSession, base: str) -> DataFrame:
    """Each listing row's location label from its anchor."""
    return I.raw_listings(spark, base).select("page_id", "row_pos", "location")


def absolute_links(spark: SparkSession, base: str, site="http://portal.example/") -> DataFrame:
    """Each listing row's absolute detail link."""
    rows = extract.listing_rows(I.parsed_listings(spark, base), ["page_id"])
    return rows.select("page_id", F.col("r.row_pos").alias("row_pos"), extract.absolute_link(site).alias("link"))


def unpack_cells(spark: SparkSession, base: str) -> DataFrame:
    """Each listing row's cell texts as district, area, use, supply and date."""
    rows = extract.listing_rows(I.parsed_listings(spark, base), ["page_id"])
    return rows.select(
        "page_id", F.col("r.row_pos").alias("row_pos"), *extract.unpacked_cells(),
        F.size("r.cells").cast("int").alias("n_cells"),
    )


def to_typed_listings(spark: SparkSession, base: str) -> DataFrame:
    """Every listing grid row of every stored fetch, typed.

    Serial numbers lose a trailing dot, areas become decimals, dates real
    dates, and blank texts NULL, so listing rows can be filtered and compared
    with detail records.
    """
    return I.typed_listings(spark, base)


def extract_page_count(spark: SparkSession, base: str) -> DataFrame:
    """The page count each listing page announces (1 when absent)."""
    pages = load(spark, base, "listing_pages")
    return pages.select("page_id", extract.extract_page_count(pages).alias("page_count"))


def extract_form_fields(spark: SparkSession, base: str) -> DataFrame:
    """The search-form inputs of each listing page."""
    return extract.form_fields(I.parsed_listings(spark, base))


def extract_search_state(spark: SparkSession, base: str) -> DataFrame:
    """The search each listing page's form shows."""
    return extract.search_state(I.parsed_listings(spark, base))


def dedupe_listing_links(spark: SparkSession, base: str) -> DataFrame:
    """One listing row per detail link, from the newest fetched page."""
    rows = I.typed_listings(spark, base, cols=("page_id", "fetched_at"), where="status = 200")
    rows = rows.where(F.col("link").isNotNull()).withColumn("_neg_pos", -F.col("row_pos"))
    best = latest.latest_by(rows, ["link"], ["fetched_at", "page_id", "_neg_pos"], count_as="n_rows")
    return best.select(
        "page_id", "row_pos", "n_rows", "serial_number", "district", "location", "link", "area", "use",
        "supply", "date", "cells_ok",
    )


# ---------------------------------------------------------------- detail pages


def split_detail_pages(spark: SparkSession, base: str) -> DataFrame:
    """Each detail page marked as a record or a reject; rejects written to a quarantine."""
    flags = extract.detail_flags(I.parsed_details(spark, base, cols=("fetch_id", "url")))
    path = run_dir(spark, "split_detail_pages")
    flags.write.parquet(path + "/flags")
    out = spark.read.parquet(path + "/flags")
    out.where("not has_table").select("fetch_id", "url", "reason").write.parquet(path + "/rejects")
    return out


def extract_details(spark: SparkSession, base: str) -> DataFrame:
    """The raw slot texts of every detail page holding the record table."""
    return I.raw_details(I.parsed_details(spark, base, cols=("fetch_id", "url")))


def extract_payments(spark: SparkSession, base: str) -> DataFrame:
    """Every instalment row of every record page."""
    return extract.detail_payments(I.parsed_details(spark, base, cols=("fetch_id",)))


def classify_source(spark: SparkSession, base: str, compat=False) -> DataFrame:
    """Each record's land origin from its source and area slots."""
    raw = I.raw_details(I.parsed_details(spark, base, cols=("fetch_id", "url")))
    return clean.classify_source(raw, compat).select("fetch_id", "source")


def blank_sentinel_dates(spark: SparkSession, base: str, compat=False) -> DataFrame:
    """The milestone dates with the 1900-01-01 placeholder blanked."""
    raw = I.raw_details(I.parsed_details(spark, base, cols=("fetch_id", "url")))
    return clean.blank_sentinel_dates(raw, compat=compat).select("fetch_id", *MILESTONE_FIELDS)


def replace_nbsp(spark: SparkSession, base: str) -> DataFrame:
    """The actual completion date text with no-break spaces replaced."""
    raw = I.raw_details(I.parsed_details(spark, base, cols=("fetch_id", "url")))
    return clean.replace_nbsp(raw).select("fetch_id", "time4completion_reality")


def complete_authority(spark: SparkSession, base: str) -> DataFrame:
    """The approving authority with the government suffix completed."""
    raw = I.raw_details(I.parsed_details(spark, base, cols=("fetch_id", "url")))
    return clean.complete_authority(raw).select("fetch_id", "approvedby")


def fill_missing(spark: SparkSession, base: str) -> DataFrame:
    """The raw slot texts with every missing field as ''."""
    raw = I.raw_details(I.parsed_details(spark, base, cols=("fetch_id", "url")))
    return clean.fill_missing(raw)


def nest_payments(spark: SparkSession, base: str, compat=False) -> DataFrame:
    """Each record page's payment plan, one entry per term."""
    return clean.nest_payments(I.parsed_details(spark, base, cols=("fetch_id",)), compat=compat)


def to_typed_records(spark: SparkSession, base: str) -> DataFrame:
    """One cleaned, typed record per detail page holding the record table."""
    return I.typed_records(I.parsed_details(spark, base))


def payment_schedule(spark: SparkSession, base: str) -> DataFrame:
    """The instalment plan of every current record, one row per instalment."""
    cur = I.current_records(I.parsed_details(spark, base))
    return cur.select("url", F.posexplode("paid_plan").alias("p", "e")).select(
        "url", (F.col("p") + 1).cast("int").alias("position"), "e.term", "e.due_date", "e.amount", "e.note"
    )


def rejected_pages_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per fetch day, host and status: rejected detail fetches and the URLs they hit."""
    parsed = I.parsed_details(spark, base, cols=("fetch_id", "url", "fetched_at", "status"))
    rej = parsed.where("not parsed.has_table")
    return rej.groupBy(
        F.to_date("fetched_at").alias("fetch_date"), P.host_of("url").alias("host"), "status"
    ).agg(F.count(F.lit(1)).alias("n_rejected"), F.count_distinct("url").alias("n_urls"))


def detail_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Field-level changes between successive record fetches of the same URL.

    Fetches are numbered within their URL by the distributed numbering, then
    each fetch is joined to its predecessor on (url, number), so a URL fetched
    very often is still spread over many tasks.
    """
    parsed = I.parsed_details(spark, base, cols=("fetch_id", "url", "fetched_at"))
    raw = clean.fill_missing(extract.detail_slots(parsed, keep=("fetch_id", "url", "fetched_at")))
    numbered = ranking.number_rows(raw, ["url"], [F.col("fetched_at").asc(), F.col("fetch_id").asc()], name="n")
    prev = numbered.select(
        "url", (F.col("n") + 1).alias("n"), F.col("fetch_id").alias("prev_fetch_id"),
        *[F.col(f).alias(f"_old_{f}") for f in DETAIL_FIELDS],
    )
    pairs = numbered.join(prev, ["url", "n"])
    changes = F.filter(
        F.array(*[
            F.struct(F.lit(f).alias("field"), F.col(f"_old_{f}").alias("old_value"), F.col(f).alias("new_value"))
            for f in DETAIL_FIELDS
        ]),
        lambda c: c["old_value"] != c["new_value"],
    )
    return pairs.select("fetch_id", "url", "prev_fetch_id", F.explode(changes).alias("c")).select(
        "fetch_id", "c.field", "url", "prev_fetch_id", "c.old_value", "c.new_value"
    )


def dedupe_fetches(spark: SparkSession, base: str) -> DataFrame:
    """One row per page request: its latest fetch and how many fetches it had."""
    lp = load(spark, base, "listing_pages").select(
        F.lit("listing").alias("kind"), F.col("page_id").alias("id"), "url", "search_id", "page_no", "fetched_at"
    )
    dp = load(spark, base, "detail_pages").select(
        F.lit("detail").alias("kind"), F.col("fetch_id").alias("id"), "url",
        F.lit(None).cast("string").alias("search_id"), F.lit(None).cast("int").alias("page_no"), "fetched_at",
    )
    both = lp.unionByName(dp)
    best = latest.latest_by(both, ["kind", "url", "search_id", "page_no"], ["fetched_at", "id"], count_as="n_fetches")
    return best.select("kind", "id", "url", "search_id", "page_no", "fetched_at", "n_fetches")
