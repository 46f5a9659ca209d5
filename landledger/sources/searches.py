"""Saved search documents → typed searches, and their canonical condition text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.functions.typing import stripped, to_decimal
from landledger.schemas import CODE_MARK
from landledger.workspace import broadcast_if_small

CONDITIONS = ["date_range", "district", "use", "supply", "idnumber", "location", "area"]
CATEGORIES = ["district", "use", "supply"]
RESOLVED_MARK = CODE_MARK + "~"


# A saved search document: JSON with these optional keys.
SEARCH_DOCUMENT = (
    "date string, district string, use string, supply string, idnumber string, location string, "
    "area string, SortByDate boolean, SortByTime boolean"
)


def read_search_files(spark: SparkSession, path: str) -> DataFrame:
    """Saved search documents (one JSON object per file under ``path``) in the searches table's shape.

    The file path is the search id and its modification time the submission
    time. Flags must be JSON booleans; a flag given as text is NULL, never true.
    """
    docs = spark.read.schema(SEARCH_DOCUMENT).option("multiLine", True).option("recursiveFileLookup", True).json(path)
    return docs.select(
        F.col("_metadata.file_path").alias("search_id"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("submitted_at"),
        F.col("date").alias("date_range"), "district", "use", "supply", "idnumber", "location", "area",
        F.col("SortByDate").alias("sort_by_date"), F.col("SortByTime").alias("sort_by_time"),
    )


def write_search_files(searches: DataFrame, path: str) -> None:
    """Write each row of a searches table as a search document of its own, for :func:`read_search_files`."""
    searches.select(
        "search_id", F.col("date_range").alias("date"), "district", "use", "supply", "idnumber", "location", "area",
        F.col("sort_by_date").alias("SortByDate"), F.col("sort_by_time").alias("SortByTime"),
    ).write.partitionBy("search_id").json(path)


def present(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (c != "")


def dashed_date(c: Column) -> Column:
    s = stripped(c)
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.try_to_date(s, "yyyy-M-d"))


def read_searches(searches: DataFrame, default: dict | None = None) -> DataFrame:
    """Typed searches: date bounds, category names and codes, text, area test and sort.

    '' and NULL both mean "no condition". A search without any condition is
    ``empty``; with ``default`` (raw conditions by name) such a search takes
    the default search as a whole, never key by key.
    """
    df = searches
    empty_doc = ~F.greatest(*[present(c) for c in CONDITIONS])
    if default:
        df = df.withColumns({
            c: F.when(empty_doc, F.lit(default.get(c))).otherwise(F.col(c)) for c in CONDITIONS
        })
        empty_doc = ~F.greatest(*[present(c) for c in CONDITIONS])
    dr = F.col("date_range")
    has_tilde = present(dr) & (F.instr(dr, "~") > 0)
    cols = [
        F.col("search_id"),
        F.when(has_tilde, dashed_date(F.substring_index(dr, "~", 1))).alias("date_from"),
        F.when(has_tilde, dashed_date(F.expr("substring(date_range, instr(date_range, '~') + 1)"))).alias("date_to"),
    ]
    for c in CATEGORIES:
        v = F.when(present(c), F.col(c))
        resolved = v.contains(RESOLVED_MARK)
        name = F.when(resolved, F.expr(f"substring(`{c}`, instr(`{c}`, '{RESOLVED_MARK}') + 2)")).otherwise(v)
        cols += [name.alias(c), F.when(resolved, F.substring_index(v, RESOLVED_MARK, 1)).alias(f"{c}_code")]
    cols += [F.when(present(c), F.col(c)).alias(c) for c in ("idnumber", "location")]
    area = F.when(present("area"), F.col("area"))
    # Operators are tried longest first, so that "<=" is not read as "<".
    op = F.regexp_extract(area, "^(<>|<=|>=|=|<|>)", 1)
    value = to_decimal(F.expr("substring(area, length(regexp_extract(area, '^(<>|<=|>=|=|<|>)', 1)) + 1)"), 18, 6)
    ok = (op != "") & value.isNotNull()
    cols += [
        F.when(ok, op).alias("area_op"),
        F.when(ok, value).alias("area_value"),
        F.when(F.col("sort_by_time") == F.lit(True), F.lit("time")).otherwise(F.lit("date")).alias("sort"),
        empty_doc.alias("empty"),
    ]
    return df.select(*cols)


def with_condition_key(searches: DataFrame, category_codes: DataFrame, district_name_codes: DataFrame) -> DataFrame:
    """Each search's canonical condition text, as the portal encodes it.

    Terms ``name:value`` joined by ``|`` in the order date, district, use,
    supply, idnumber, location, area; categories as ``code▓~name``, free text
    as ``▓text▓``. An unresolvable category gives a NULL key and
    ``resolved = false``.
    """
    df = searches
    lookups = {
        "use": category_codes.where("kind = 'use'").select("name", "code"),
        "supply": category_codes.where("kind = 'supply'").select("name", "code"),
        "district": district_name_codes.select("name", "code"),
    }
    for c, lk in lookups.items():
        lk = broadcast_if_small(lk.select(F.col("name").alias(f"_{c}_name"), F.col("code").alias(f"_{c}_code")))
        df = df.join(lk, df[c] == lk[f"_{c}_name"], "left")
    terms, ok = [], []
    terms.append(F.when(present("date_range"), F.concat(F.lit("date:"), F.col("date_range"))))
    for c in CATEGORIES:
        given = present(c) & F.col(c).contains(RESOLVED_MARK)
        value = F.when(given, F.col(c)).when(
            present(c) & F.col(f"_{c}_code").isNotNull(), F.concat(F.col(f"_{c}_code"), F.lit(RESOLVED_MARK), F.col(c))
        )
        terms.append(F.when(present(c), F.concat(F.lit(f"{c}:"), value)))
        ok.append(~present(c) | value.isNotNull())
    for c in ("idnumber", "location"):
        terms.append(F.when(present(c), F.concat(F.lit(f"{c}:{CODE_MARK}"), F.col(c), F.lit(CODE_MARK))))
    terms.append(F.when(present("area"), F.concat(F.lit("area:"), F.col("area"))))
    resolved = ok[0] & ok[1] & ok[2]
    return df.select(
        "search_id",
        F.when(resolved, F.concat_ws("|", *terms)).alias("condition_key"),
        resolved.alias("resolved"),
    )
