"""Jobs over exported records, saved searches and the code dictionaries.

Every function takes the Spark session and the folder holding the tables,
and returns a DataFrame; parameters default to the standard report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.functions.typing import stripped, stripped_or_null
from landledger.operators import filters, matching, ranking
from landledger.operators.clean import typed_fields
from landledger.plans import inputs as I
from landledger.plans.inputs import load
from landledger.schemas import DATE_FIELDS, DECIMAL_FIELDS
from landledger.sources import codes, searches
from landledger.workspace import broadcast_if_small, run_dir

KEY = ["url", "feed_file", "exported_at"]


# ---------------------------------------------------------------- single filters


def filter_date(spark: SparkSession, base: str, start="2019-01-01", end="2019-12-31") -> DataFrame:
    """Exported records signed within [start, end]; either end may be None."""
    return filters.filter_date(I.typed_feed(spark, base), start, end).select(*KEY, "date4sign")


def filter_district(spark: SparkSession, base: str, name="青澜市") -> DataFrame:
    """Exported records in a district or city, including the city's districts."""
    df = filters.filter_district(I.typed_feed(spark, base), name, I.district_scope(spark, base))
    return df.select(*KEY, "district")


def filter_use(spark: SparkSession, base: str, name="居住类用地") -> DataFrame:
    """Exported records of a land-use leaf or class."""
    return filters.filter_use(I.typed_feed(spark, base), name, I.category_scope(spark, base)).select(*KEY, "use")


def filter_supply(spark: SparkSession, base: str, name="公开竞价出让") -> DataFrame:
    """Exported records of a supply method or its sub-methods."""
    df = filters.filter_supply(I.typed_feed(spark, base), name, I.category_scope(spark, base))
    return df.select(*KEY, "supply")


def filter_idnumber(spark: SparkSession, base: str, text="2019") -> DataFrame:
    """Exported records whose supervision number contains ``text``."""
    return filters.filter_idnumber(I.typed_feed(spark, base), text).select(*KEY, "idnumber")


def filter_location(spark: SparkSession, base: str, text="滨江路") -> DataFrame:
    """Exported records whose location contains ``text``."""
    return filters.filter_location(I.typed_feed(spark, base), text).select(*KEY, "location")


def filter_area(spark: SparkSession, base: str, op=">=", value=5) -> DataFrame:
    """Exported records whose area compares with ``value`` by ``op``."""
    return filters.filter_area(I.typed_feed(spark, base), op, value).select(*KEY, "area")


def search_records(spark: SparkSession, base: str, start="2019-01-01", end="2019-12-31", district="青澜市",
                   use="居住类用地", supply=None, idnumber=None, location=None, area_op=None,
                   area_value=None) -> DataFrame:
    """Exported records meeting every given condition together."""
    df = filters.search_records(
        I.typed_feed(spark, base), I.district_scope(spark, base), I.category_scope(spark, base),
        start=start, end=end, district=district, use=use, supply=supply, idnumber=idnumber,
        location=location, area_op=area_op, area_value=area_value,
    )
    return df.select(*KEY, "date4sign", "district", "use", "area")


# ---------------------------------------------------------------- dictionaries


def read_codes(spark: SparkSession, base: str) -> DataFrame:
    """The name → code lookup, later duplicates winning, with every code of a name."""
    return codes.read_codes(load(spark, base, "land_codes"))


def expand_hierarchy(spark: SparkSession, base: str) -> DataFrame:
    """Every category code paired with itself and each ancestor.

    A search by a class name must reach all its leaves; this table is the
    closure that the category filters join against.
    """
    return codes.expand_hierarchy(load(spark, base, "land_codes"))


def expand_districts(spark: SparkSession, base: str) -> DataFrame:
    """Every district name form paired with its own and its city's code."""
    return codes.expand_districts(load(spark, base, "districts"))


def resolve_codes(spark: SparkSession, base: str) -> DataFrame:
    """Each exported record with the codes of its district, use and supply names."""
    feed = load(spark, base, "record_feed").select(*KEY, "district", "use", "supply")
    cc = codes.category_codes(load(spark, base, "land_codes"))
    lookups = {
        "use": cc.where("kind = 'use'"),
        "supply": cc.where("kind = 'supply'"),
        "district": codes.district_codes(load(spark, base, "districts")),
    }
    df = feed
    for c, lk in lookups.items():
        lk = broadcast_if_small(lk.select(F.col("name").alias(f"_{c}"), F.col("code").alias(f"{c}_code")))
        df = df.join(lk, stripped(df[c]) == lk[f"_{c}"], "left").drop(f"_{c}")
    return df.select(*KEY, "district", "district_code", "use", "use_code", "supply", "supply_code")


def unknown_category_names(spark: SparkSession, base: str) -> DataFrame:
    """District, use and supply names in exported records that no dictionary resolves."""
    r = resolve_codes(spark, base)
    entries = F.explode(F.array(*[
        F.struct(F.lit(k).alias("kind"), stripped(k).alias("name"), F.col(f"{k}_code").alias("code"))
        for k in ("district", "use", "supply")
    ]))
    e = r.select(entries.alias("e")).select("e.*")
    return e.where((F.col("name") != "") & F.col("code").isNull()).groupBy("kind", "name").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


# ---------------------------------------------------------------- searches


def read_searches(spark: SparkSession, base: str) -> DataFrame:
    """Saved searches, typed: date bounds, category names and codes, text fragments, area test and sort.

    '' and NULL both mean "no condition"; a search with no condition at all is
    flagged ``empty`` and takes part in no matching.
    """
    return I.typed_searches(spark, base)


def with_condition_key(spark: SparkSession, base: str) -> DataFrame:
    """Each saved search's canonical condition text.

    The text is how the portal encodes a search (``code▓~name`` for categories,
    ``▓text▓`` for fragments), so result pages and page requests can be matched
    back to the search that produced them. Unresolvable categories leave it NULL.
    """
    return searches.with_condition_key(
        load(spark, base, "searches"),
        codes.category_codes(load(spark, base, "land_codes")),
        codes.district_name_codes(load(spark, base, "districts")),
    )


def invalid_searches(spark: SparkSession, base: str) -> DataFrame:
    """Saved searches that cannot run as written, with the problems found; quarantined."""
    raw = load(spark, base, "searches")
    typed = I.typed_searches(spark, base)
    keys = with_condition_key(spark, base)
    dr = F.col("date_range")
    left = F.substring_index(dr, "~", 1)
    right = F.expr("substring(date_range, instr(date_range, '~') + 1)")

    def side_bad(side):
        return (stripped(side) != "") & searches.dashed_date(side).isNull()

    has = searches.present
    df = raw.join(typed, "search_id").join(keys, "search_id")
    bad_date = has(dr) & (
        (F.instr(dr, "~") == 0) | side_bad(left) | side_bad(right)
        | F.coalesce(F.col("date_from") > F.col("date_to"), F.lit(False))
    )
    out = df.select(
        "search_id",
        F.coalesce(bad_date, F.lit(False)).alias("bad_date"),
        (~F.col("resolved")).alias("unknown_category"),
        (has("area") & (F.col("area_op").isNull() | F.col("area_value").isNull())).alias("bad_area"),
        F.coalesce((F.col("sort_by_date") & F.col("sort_by_time")), F.lit(False)).alias("both_sorts"),
    ).where("bad_date or unknown_category or bad_area or both_sorts")
    path = run_dir(spark, "invalid_searches") + "/quarantine"
    out.write.parquet(path)
    return spark.read.parquet(path)


def search_many(spark: SparkSession, base: str) -> DataFrame:
    """Every non-empty saved search paired with the current exported records it matches."""
    m = matching.search_many(I.current_feed(spark, base), I.search_plans(spark, base))
    return m.select("search_id", "url", "date4sign")


def _numbered(spark, base, page_size=30, max_pages=None):
    records = I.current_feed(spark, base).select("url", "exported_at", *matching.RECORD_COLUMNS)
    return ranking.number_results(records, I.search_plans(spark, base), page_size, max_pages)


def number_results(spark: SparkSession, base: str, page_size=30) -> DataFrame:
    """Each match's serial number and result page within its search."""
    return _numbered(spark, base, page_size).select("search_id", "url", "serial_number", "page_no")


def cap_results(spark: SparkSession, base: str, page_size=30, max_pages=200) -> DataFrame:
    """Per search, only the matches on its first ``max_pages`` result pages."""
    return ranking.cap_results(_numbered(spark, base, page_size, max_pages), max_pages).select(
        "search_id", "url", "serial_number", "page_no"
    )


def count_pages(spark: SparkSession, base: str, page_size=30, cap=200) -> DataFrame:
    """Per non-empty search: matches, total, reachable pages and truncation."""
    m = matching.search_many(I.current_feed(spark, base), I.search_plans(spark, base))
    s = I.typed_searches(spark, base).where(~F.col("empty"))
    return ranking.count_pages(m.select("search_id"), s, page_size, cap)


def answer_saved_searches(spark: SparkSession, base: str, page_size=30, max_pages=200) -> DataFrame:
    """Every saved search answered with the portal's numbering and cap, one result feed per search."""
    records = I.current_feed(spark, base).select("url", "exported_at", "price", *matching.RECORD_COLUMNS)
    numbered = ranking.number_results(records, I.search_plans(spark, base), page_size, max_pages)
    out = ranking.cap_results(numbered, max_pages).select(
        "search_id", "url", "serial_number", "page_no", "district", "location", "area", "use", "supply",
        "date4sign", "price",
    )
    path = run_dir(spark, "answer_saved_searches") + "/results"
    # One file for every 200 pages of a search, so that a search without a cap is written by many tasks.
    out.repartition("search_id", F.floor((F.col("page_no") - 1) / 200)).write.partitionBy("search_id").json(path, compression="gzip")
    back = spark.read.schema(out.schema).json(path)
    return back.select(*out.columns)


# ---------------------------------------------------------------- order and pages


def sort_by_date(spark: SparkSession, base: str, ascending=False) -> DataFrame:
    """Current exported records, latest signing date first, with their rank."""
    r = I.current_feed(spark, base).select("url", "date4sign")
    return ranking.sort_by_date(r, ascending).select("url", "date4sign", "rank")


def sort_by_time(spark: SparkSession, base: str, time_col="exported_at", ascending=False) -> DataFrame:
    """Current exported records by a named time column, with their rank."""
    r = I.current_feed(spark, base).select("url", time_col)
    return ranking.sort_by_time(r, time_col, ascending).select("url", time_col, "rank")


def get_page(spark: SparkSession, base: str, page_no=3, page_size=30) -> DataFrame:
    """One page of the date-ordered current records."""
    r = I.current_feed(spark, base).select("url", "date4sign")
    return ranking.get_page(r, ranking.date_order(), page_no, page_size, day=F.col("date4sign")).select(
        "url", "date4sign", "rank"
    )


# ---------------------------------------------------------------- feed quality


def feed_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """URLs exported more than once, with copies, distinct versions and files."""
    feed = load(spark, base, "record_feed")
    record = [c for c in feed.columns if c not in ("feed_file", "exported_at")]
    # Equal rows are counted first, so the distinct counts see each version of a record once.
    rows = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return rows.groupBy("url").agg(
        F.sum("_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        F.count_distinct(F.sha2(F.to_json(F.struct(*record), {"ignoreNullFields": "false"}), 256)).alias("n_versions"),
        F.count_distinct("feed_file").alias("n_files"),
    ).where("n_rows > 1")


PARSED_FIELDS = list(DECIMAL_FIELDS) + DATE_FIELDS


def field_parse_failures(spark: SparkSession, base: str) -> DataFrame:
    """Per typed field of the exported records: non-empty raw values and how many fail to parse."""
    feed = load(spark, base, "record_feed")
    typed = typed_fields(PARSED_FIELDS)
    aggs = []
    for f in PARSED_FIELDS:
        nonempty = stripped_or_null(F.col(f)).isNotNull()
        aggs += [
            F.count(F.when(nonempty, 1)).alias(f"{f}__n"),
            F.count(F.when(nonempty & typed[f].isNull(), 1)).alias(f"{f}__f"),
        ]
    totals = feed.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"{f}__n").alias("n_nonempty"), F.col(f"{f}__f").alias("n_failed"))
        for f in PARSED_FIELDS
    ]))
    return totals.select(rows.alias("r")).select("r.*")
