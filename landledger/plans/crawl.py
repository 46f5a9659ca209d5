"""Crawl jobs: following links, coverage, re-crawl queues, searches over listings, ingestion.

Joins between listing rows and detail records are on the link URL. Both
sides grow with the crawl, so these are shuffle joins; a few hot parcels
appear on many result pages, which adaptive execution's skew-join handling
splits (the record side has one row per URL, so replicating it is cheap).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.functions.typing import empty_to_null
from landledger.operators import clean, extract, filters, keyed_table, latest, ranking
from landledger.plans import inputs as I
from landledger.plans.inputs import load
from landledger.plans.pages import dedupe_listing_links
from landledger.schemas import TYPED_RECORD_FIELDS
from landledger.sources import codes, pages as P, searches
from landledger.sources.feeds import write_feed
from landledger.workspace import broadcast_if_small, clustered_for, list_dirs, path_exists, run_dir

RECORD_COLUMNS = [c for c in TYPED_RECORD_FIELDS if c != "url"]


def _link_status(spark, base) -> DataFrame:
    """Per detail URL: fetch attempts and whether any fetch holds the record table."""
    flags = extract.detail_flags(I.parsed_details(spark, base, cols=("fetch_id", "url")))
    return flags.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_attempts"), F.max(F.col("has_table").cast("int")).alias("covered")
    )


def _links(spark, base, where: str | None = None, cols=("page_id",)) -> DataFrame:
    rows = I.raw_listings(spark, base, cols=cols, where=where)
    return rows.where(F.col("link") != "")


def _recrawl(links: DataFrame, status: DataFrame) -> DataFrame:
    joined = links.join(status, links["link"] == status["url"], "left")
    return joined.where(F.coalesce(F.col("covered"), F.lit(0)) == 0).select(
        "link",
        F.when(F.col("n_attempts") > 0, F.lit("rejected")).otherwise(F.lit("not_fetched")).alias("reason"),
        F.coalesce(F.col("n_attempts"), F.lit(0)).cast("bigint").alias("n_attempts"),
    )


def recrawl_list(spark: SparkSession, base: str) -> DataFrame:
    """Links on listing pages still lacking a usable detail record, with the reason; written as a queue."""
    links = _links(spark, base).select("link").distinct()
    out = _recrawl(links, _link_status(spark, base))
    path = run_dir(spark, "recrawl_list") + "/queue"
    out.write.parquet(path)
    return spark.read.parquet(path)


def follow_links(spark: SparkSession, base: str) -> DataFrame:
    """Each listing row with the current detail record of the page it links to."""
    rows = I.typed_listings(spark, base).where(F.col("link").isNotNull())
    rec = I.current_records(I.parsed_details(spark, base))
    rec = rec.select("url", "fetch_id", "idnumber", "date4sign", F.col("area").alias("record_area"), "price")
    j = rows.join(rec, rows["link"] == rec["url"])
    return j.select(
        "page_id", "row_pos", "link", "date", F.col("area").alias("listing_area"), "fetch_id", "idnumber",
        "date4sign", F.col("record_area").alias("area"), "price",
    )


def listing_detail_mismatches(spark: SparkSession, base: str) -> DataFrame:
    """Listing rows whose area, use, supply or date disagree with the linked record."""
    rows = I.typed_listings(spark, base).where(F.col("link").isNotNull())
    rec = I.current_records(I.parsed_details(spark, base)).select(
        "url", F.col("area").alias("r_area"), F.col("use").alias("r_use"),
        F.col("supply").alias("r_supply"), F.col("date4sign").alias("r_date"),
    )
    j = rows.join(rec, rows["link"] == rec["url"])

    def text(c, kind):
        if kind == "decimal":
            return F.col(c).cast("string")
        if kind == "date":
            return F.date_format(c, "yyyy-MM-dd")
        return F.col(c)

    checks = []
    for field, lc, rc, kind in (("area", "area", "r_area", "decimal"), ("use", "use", "r_use", "text"),
                                ("supply", "supply", "r_supply", "text"), ("date", "date", "r_date", "date")):
        bad = F.col(lc).isNotNull() & (F.col(rc).isNull() | (F.col(lc) != F.col(rc)))
        checks.append(F.when(bad, F.struct(
            F.lit(field).alias("field"), text(lc, kind).alias("listing_value"), text(rc, kind).alias("record_value")
        )))
    found = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return j.select("page_id", "row_pos", "link", F.explode(found).alias("m")).select(
        "page_id", "row_pos", "m.field", "link", "m.listing_value", "m.record_value"
    )


def crawl_listing_details(spark: SparkSession, base: str) -> DataFrame:
    """Every linked parcel's cleaned record; rejects quarantined, unlinked links queued for re-crawl."""
    path = run_dir(spark, "crawl_listing_details")
    parsed = I.parsed_details(spark, base)
    parsed.write.parquet(path + "/parsed")
    parsed = spark.read.parquet(path + "/parsed")
    extract.detail_flags(parsed).where("not has_table").select("fetch_id", "url", "reason").write.parquet(
        path + "/rejects"
    )
    rows = _links(spark, base)
    # One row per link, used for the re-crawl queue and the records: stored once
    # so the listing pages are parsed once.
    rows.groupBy("link").agg(F.count(F.lit(1)).alias("n_listing_rows")).write.parquet(path + "/links")
    link_rows = spark.read.parquet(path + "/links")
    status = extract.detail_flags(parsed).groupBy("url").agg(
        F.count(F.lit(1)).alias("n_attempts"), F.max(F.col("has_table").cast("int")).alias("covered")
    )
    _recrawl(link_rows.select("link"), status).write.parquet(path + "/recrawl")
    rec = I.current_records(parsed)
    rec.write.parquet(path + "/records")
    rec = spark.read.parquet(path + "/records")
    out = link_rows.join(rec, link_rows["link"] == rec["url"])
    return out.select("link", "n_listing_rows", "fetch_id", *RECORD_COLUMNS)


def crawl_search_listings(spark: SparkSession, base: str) -> DataFrame:
    """Per saved search, the typed rows of its latest fetched result pages; stored and exported as GBK."""
    s = I.typed_searches(spark, base).select("search_id")
    lp = load(spark, base, "listing_pages").where("status = 200 and page_no is not null")
    lp = lp.join(broadcast_if_small(s), "search_id", "left_semi")
    # The newest fetch per (search, page) is chosen from the keys alone; the pages
    # are then kept by page id, so page bodies are shuffled only when the winners
    # are too many to broadcast.
    winners = latest.latest_by(lp.select("search_id", "page_no", "fetched_at", "page_id"),
                               ["search_id", "page_no"], ["fetched_at", "page_id"]).select("page_id")
    newest = lp.join(winners, "page_id", "left_semi")
    parsed = extract.parse_listing_pages(newest.select("search_id", "page_no", "page_id", "html"))
    rows = extract.listing_rows(parsed, ["search_id", "page_no"])
    cells = extract.unpacked_cells()
    raw = rows.select(
        "search_id", "page_no", F.col("r.row_pos").alias("row_pos"),
        F.coalesce(F.col("r.serial"), F.lit("")).alias("serial_number"), cells[0],
        extract.anchor_label().alias("location"), extract.absolute_link().alias("link"), *cells[1:],
    )
    typed = clean.to_typed_listings(raw, keep=("search_id", "page_no", "row_pos"))
    path = run_dir(spark, "crawl_search_listings")
    typed.write.parquet(path + "/listings")
    out = spark.read.parquet(path + "/listings")
    write_feed(out, path + "/feed", encoding="GBK")
    return out


def page_manifest(spark: SparkSession, base: str, cap=200) -> DataFrame:
    """Per saved search, the result pages to request and whether each was fetched."""
    s = I.typed_searches(spark, base).select("search_id", "sort")
    keys = searches.with_condition_key(
        load(spark, base, "searches"),
        codes.category_codes(load(spark, base, "land_codes")),
        codes.district_name_codes(load(spark, base, "districts")),
    ).select("search_id", "condition_key")
    lp = load(spark, base, "listing_pages").where("status = 200")
    # The page count is read from each first page before the latest one is chosen,
    # so only an integer per fetch is shuffled, never the page body.
    firsts = lp.where("page_no = 1")
    firsts = firsts.select("search_id", "fetched_at", "page_id", extract.extract_page_count(firsts).alias("n"))
    counts = latest.latest_by(firsts, ["search_id"], ["fetched_at", "page_id"]).select("search_id", "n")
    fetched = lp.where("search_id is not null and page_no is not null").select("search_id", "page_no").distinct()
    m = s.join(counts, "search_id").select(
        "search_id", "sort", F.explode(ranking.page_numbers(F.col("n"), cap)).alias("page_no")
    )
    m = m.join(keys, "search_id", "left").join(fetched.withColumn("fetched", F.lit(True)), ["search_id", "page_no"], "left")
    return m.select("search_id", "page_no", "condition_key", "sort", F.coalesce("fetched", F.lit(False)).alias("fetched"))


def crawl_coverage_report(spark: SparkSession, base: str) -> DataFrame:
    """Per saved search, how completely its result pages and their detail pages were fetched."""
    man = page_manifest(spark, base).groupBy("search_id").agg(
        F.count(F.lit(1)).cast("int").alias("expected_pages"),
        F.count(F.when(F.col("fetched"), 1)).cast("int").alias("fetched_pages"),
    )
    links = _links(spark, base, where="status = 200 and search_id is not null", cols=("search_id",))
    links = links.select("search_id", "link").distinct()
    status = _link_status(spark, base)
    j = links.join(status, links["link"] == status["url"], "left")
    per = j.groupBy("search_id").agg(
        F.count(F.lit(1)).alias("n_links"),
        F.count(F.when(F.col("covered") == 1, 1)).alias("with_record"),
        F.count(F.when((F.coalesce(F.col("covered"), F.lit(0)) == 0) & (F.col("n_attempts") > 0), 1)).alias("rejected"),
        F.count(F.when(F.col("n_attempts").isNull(), 1)).alias("not_fetched"),
    )
    out = man.join(per, "search_id", "left")
    return out.select(
        "search_id", "expected_pages", "fetched_pages",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_links", "with_record", "rejected", "not_fetched")],
    )


def _listing_search(rows: DataFrame, spark, base, start=None, end=None, district=None, use=None, supply=None,
                    location=None, area_op=None, area_value=None) -> DataFrame:
    return filters.search_records(
        rows, I.district_scope(spark, base), I.category_scope(spark, base), start=start, end=end,
        district=district, use=use, supply=supply, location=location, area_op=area_op, area_value=area_value,
        date_col="date",
    )


def flagship_search(spark: SparkSession, base: str, start="2019-01-01", end="2020-01-01", district="青澜市",
                    use="居住类用地") -> DataFrame:
    """The default search over stored result pages: residential parcels of the main city, newest first."""
    rows = I.typed_listings(spark, base, cols=("page_id", "fetched_at"), where="status = 200")
    hits = _listing_search(rows, spark, base, start=start, end=end, district=district, use=use)
    hits = hits.where(F.col("link").isNotNull()).withColumn("_neg_pos", -F.col("row_pos"))
    best = latest.latest_by(hits, ["link"], ["fetched_at", "page_id", "_neg_pos"])
    cols = ["link", "district", "location", "area", "use", "supply", "date"]
    ranked = ranking.number_rows(best.select(*cols), [], [F.col("date").desc_nulls_last(), F.col("link").asc()])
    return ranked.select(*cols, "rank")


def search_listings(spark: SparkSession, base: str, start="2019-01-01", end="2019-12-31", district="北湾市",
                    use=None, supply="公开竞价出让", location=None, area_op=">", area_value=1) -> DataFrame:
    """The current listing table searched by date, district, use, supply, location and area together."""
    rows = dedupe_listing_links(spark, base)
    hits = _listing_search(rows, spark, base, start=start, end=end, district=district, use=use, supply=supply,
                           location=location, area_op=area_op, area_value=area_value)
    return hits.select("link", "district", "area", "use", "supply", "date")


def assign_search_ids(spark: SparkSession, base: str) -> DataFrame:
    """Result pages that lost their search id, given the single saved search their form identifies."""
    parsed = I.parsed_listings(spark, base, where="search_id is null")
    state = extract.search_state(parsed)
    fields = ["date_from", "date_to", "district", "use", "supply", "idnumber", "location", "area_op",
              "area_value", "sort"]
    text = {"district", "use", "supply", "idnumber", "location", "area_op"}

    def norm(df, prefix=""):
        return [(empty_to_null(F.col(f)) if f in text else F.col(f)).alias(prefix + f) for f in fields]

    s = I.typed_searches(spark, base).where(~F.col("empty"))
    s = broadcast_if_small(s.select("search_id", *norm(s, "q_")))
    st = state.select("page_id", *norm(state))
    cond = None
    for f in fields:
        c = st[f].eqNullSafe(s["q_" + f])
        cond = c if cond is None else cond & c
    j = st.join(s, cond, "left")
    return j.groupBy("page_id").agg(
        F.count("search_id").cast("int").alias("n_candidates"), F.min("search_id").alias("_one")
    ).select("page_id", F.when(F.col("n_candidates") == 1, F.col("_one")).alias("search_id"), "n_candidates")


def ingest_detail_pages(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Stored detail pages → the current record per URL; rejects quarantined, raw pages archived.

    ``target`` is the folder holding the records table, the quarantine and the
    archive; re-running on the same or more pages parses only the fetches that
    it has not seen and leaves one record per URL, the newest valid fetch.
    """
    target = target or run_dir(spark, "ingest_detail_pages")
    pages = load(spark, base, "detail_pages")
    fetches = pages.select("fetch_id")
    if path_exists(spark, target + "/fetches"):
        fetches = fetches.join(spark.read.parquet(target + "/fetches"), "fetch_id", "left_anti")
        # Chosen by id alone; page bodies are not moved to be compared.
        pages = pages.join(fetches, "fetch_id", "left_semi")
    step = run_dir(spark, "parsed_details")
    extract.parse_detail_pages(pages.select("fetch_id", "url", "fetched_at", "status", "html")).write.parquet(step + "/parsed")
    parsed = spark.read.parquet(step + "/parsed")
    rejects = extract.detail_flags(parsed, keep=("fetch_id", "url", "fetched_at", "status")).where(
        "not has_table"
    ).drop("has_table")
    if path_exists(spark, target + "/rejects"):
        held = spark.read.parquet(target + "/rejects").select("fetch_id")
        rejects = rejects.join(held, "fetch_id", "left_anti")
    rejects.write.mode("append").parquet(target + "/rejects")
    records = I.typed_records(parsed)
    cur = keyed_table.merge_latest(records, target + "/records", ["url"], ["fetched_at", "fetch_id"])
    P.append_to_archive(P.detail_page_table(pages), target + "/archive")
    parsed.select("fetch_id").write.mode("append").parquet(target + "/fetches")
    return cur.select("fetch_id", "fetched_at", *TYPED_RECORD_FIELDS)


def write_records_by_year(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Current records stored partitioned by signing year, read back.

    Each run writes a new version of the table ``target``, so a record whose
    signing year changed leaves nothing behind in its old partition, and
    readers of the version before are not disturbed.
    """
    target = target or run_dir(spark, "write_records_by_year") + "/records"
    done = [int(d[2:]) for d in list_dirs(spark, target) if d.startswith("v=") and d[2:].isdigit()]
    path = f"{target}/v={max(done, default=0) + 1}"
    cur = I.current_records(I.parsed_details(spark, base)).withColumn("sign_year", F.year("date4sign"))
    cur = clustered_for(cur, ["sign_year"], ["url"], materialize=True)
    cur.write.partitionBy("sign_year").parquet(path)
    back = spark.read.parquet(path)
    return back.select("url", "fetch_id", "date4sign", F.col("sign_year").cast("int").alias("sign_year"))


def merge_feed_into_records(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Exported and page records merged into the table ``target``, one current record per URL.

    Merging again, or merging another folder of tables, updates the same table.
    """
    target = target or run_dir(spark, "merge_feed_into_records") + "/records"
    feed = I.typed_feed(spark, base).select(
        F.lit("feed").alias("origin"), F.col("exported_at").alias("as_of"), "feed_file", *TYPED_RECORD_FIELDS
    )
    pages = I.current_records(I.parsed_details(spark, base)).select(
        F.lit("page").alias("origin"), F.col("fetched_at").alias("as_of"),
        F.lit(None).cast("string").alias("feed_file"), *TYPED_RECORD_FIELDS,
    )
    cands = feed.unionByName(pages).withColumn("_page_first", (F.col("origin") == "page").cast("int"))
    merged = keyed_table.merge_latest(cands, target, ["url"], ["as_of", "_page_first", "feed_file"])
    return merged.select("origin", "as_of", *TYPED_RECORD_FIELDS)
