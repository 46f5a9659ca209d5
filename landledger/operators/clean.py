"""Cleaning and typing of extracted records, all as native column expressions.

The order for detail records is fixed: classify the source slot (it must tell
a missing slot from a present one), nest the payment rows, fill missing
fields, replace no-break spaces, blank the sentinel dates, complete the
authority name, then type. ``compat=True`` reproduces the portal crawler's
literal output for the three rules where its code and intent differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landledger.functions.typing import (
    empty_to_null,
    is_zero_number,
    stripped_or_null,
    text_or_null,
    to_date,
    to_decimal,
    to_serial,
)
from landledger.schemas import (
    AUTHORITY_SUFFIX,
    DATE_FIELDS,
    DECIMAL_FIELDS,
    DETAIL_FIELDS,
    MILESTONE_FIELDS,
    SENTINEL_DATE,
    SOURCE_EXISTING,
    SOURCE_NEW,
    SOURCE_NEW_FROM_STOCK,
    TYPED_PLAN,
    TYPED_RECORD_FIELDS,
)


def classify_source(df: DataFrame, compat: bool = False) -> DataFrame:
    """Replace the raw source slot by the land-origin class it stands for.

    Missing slot → ''; equal to the area text → existing land; a number equal
    to zero → newly added (skipped with ``compat``); else newly added from stock.
    """
    src = F.col("source")
    area = F.coalesce(F.col("area"), F.lit(""))
    out = F.when(src.isNull(), F.lit("")).when(src == area, F.lit(SOURCE_EXISTING))
    if not compat:
        out = out.when(is_zero_number(src), F.lit(SOURCE_NEW))
    return df.withColumn("source", out.otherwise(F.lit(SOURCE_NEW_FROM_STOCK)))


def blank_sentinel_dates(df: DataFrame, cols=tuple(MILESTONE_FIELDS), compat: bool = False) -> DataFrame:
    """``1900-01-01`` in the milestone dates means "no date" and becomes ''."""
    out = {}
    for c in cols:
        v = F.coalesce(F.col(c), F.lit(""))
        out[c] = v if compat else F.when(v == SENTINEL_DATE, F.lit("")).otherwise(v)
    return df.withColumns(out)


def replace_nbsp(df: DataFrame, cols=("time4completion_reality",)) -> DataFrame:
    """Replace U+00A0 by an ordinary space, without trimming."""
    return df.withColumns({c: F.coalesce(F.translate(F.col(c), "\u00a0", " "), F.lit("")) for c in cols})


def complete_authority(df: DataFrame, suffix: str = AUTHORITY_SUFFIX, col: str = "approvedby") -> DataFrame:
    """Append the government suffix to a non-empty name that does not contain it anywhere."""
    c = F.coalesce(F.col(col), F.lit(""))
    return df.withColumn(col, F.when((c != "") & ~c.contains(suffix), F.concat(c, F.lit(suffix))).otherwise(c))


def fill_missing(df: DataFrame, cols=tuple(DETAIL_FIELDS) + ("url",)) -> DataFrame:
    """A field that could not be extracted becomes ''; the record is kept."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit("")) for c in cols if c in df.columns})


def nested_payments(payments: Column, compat: bool = False) -> Column:
    """Fold a page's payment rows (arrays of texts) into ``[{term, fields}]``.

    Rows without any text are dropped; for a repeated term the later row wins
    and keeps its own position. ``fields`` holds the date, amount and note texts
    that are present. With ``compat`` only the last row counts, and a page
    without rows, or whose last row is empty, gets NULL.
    """
    if compat:
        last = F.element_at(payments, -1)
        return F.when(
            (F.size(payments) > 0) & (F.size(last) > 0),
            F.array(F.struct(last[0].alias("term"), F.slice(last, 2, 3).alias("fields"))),
        )
    entries = F.filter(
        F.transform(payments, lambda t, i: F.struct(
            i.alias("pos"), F.try_element_at(t, F.lit(1)).alias("term"), F.slice(t, 2, 3).alias("fields")
        )),
        lambda e: e["term"].isNotNull(),
    )
    winners = F.filter(
        entries,
        lambda e: ~F.exists(entries, lambda x: (x["term"] == e["term"]) & (x["pos"] > e["pos"])),
    )
    return F.transform(winners, lambda e: F.struct(e["term"].alias("term"), e["fields"].alias("fields")))


def nest_payments(parsed_details: DataFrame, keep=("fetch_id",), compat: bool = False) -> DataFrame:
    """``paid_plan`` per page holding the record table, computed without a shuffle."""
    return parsed_details.where("parsed.has_table").select(
        *keep, nested_payments(F.col("parsed.payments"), compat).alias("paid_plan")
    )


def typed_plan(plan: Column) -> Column:
    """Type ``[{term, fields}]`` entries as term, due date, amount and note."""
    return F.transform(plan, lambda e: F.struct(
        e["term"].alias("term"),
        to_date(F.try_element_at(e["fields"], F.lit(1))).alias("due_date"),
        to_decimal(F.try_element_at(e["fields"], F.lit(2)), 20, 4).alias("amount"),
        F.try_element_at(e["fields"], F.lit(3)).alias("note"),
    )).cast(TYPED_PLAN)


def typed_fields(text_fields=tuple(DETAIL_FIELDS)) -> dict:
    """Typing expressions for the record fields: decimals, dates, else exact text."""
    out = {}
    for f in text_fields:
        if f in DECIMAL_FIELDS:
            out[f] = to_decimal(F.col(f), *DECIMAL_FIELDS[f])
        elif f in DATE_FIELDS:
            out[f] = to_date(F.col(f))
        else:
            out[f] = text_or_null(F.col(f))
    return out


def clean_details(parsed_details: DataFrame, keep=("fetch_id", "url"), compat: bool = False) -> DataFrame:
    """Raw slot texts of record pages, cleaned in the fixed order, still as text."""
    slots = [F.col(f"parsed.slots.{f}").alias(f) for f in DETAIL_FIELDS]
    df = parsed_details.where("parsed.has_table").select(
        *keep, *slots, nested_payments(F.col("parsed.payments"), compat).alias("paid_plan")
    )
    df = classify_source(df, compat)
    df = fill_missing(df)
    df = replace_nbsp(df)
    df = blank_sentinel_dates(df, compat=compat)
    return complete_authority(df)


def to_typed_records(parsed_details: DataFrame, keep=("fetch_id", "fetched_at"), compat: bool = False) -> DataFrame:
    """One cleaned, typed record per page holding the record table."""
    keep = [k for k in keep if k != "url"]
    df = clean_details(parsed_details, keep=tuple(keep) + ("url",), compat=compat)
    typed = typed_fields()
    cols = []
    for f in TYPED_RECORD_FIELDS:
        if f == "paid_plan":
            cols.append(typed_plan(F.col("paid_plan")).alias("paid_plan"))
        elif f == "url":
            cols.append(F.col("url"))
        else:
            cols.append(typed[f].alias(f))
    return df.select(*keep, *cols)


def type_feed_records(feed: DataFrame, keep=()) -> DataFrame:
    """Type exported records (text fields as stored) with the same rules as pages."""
    typed = typed_fields()
    cols = []
    for f in TYPED_RECORD_FIELDS:
        if f == "paid_plan":
            cols.append(typed_plan(F.col("paid_plan")).alias("paid_plan"))
        elif f == "url":
            cols.append(F.col("url"))
        else:
            cols.append(typed[f].alias(f))
    return feed.select(*keep, *cols)


def to_typed_listings(listings: DataFrame, keep=("page_id", "row_pos")) -> DataFrame:
    """Raw listing rows → typed listing rows."""
    return listings.select(
        *keep,
        to_serial(F.col("serial_number")).alias("serial_number"),
        stripped_or_null(F.col("district")).alias("district"),
        empty_to_null(F.col("location")).alias("location"),
        empty_to_null(F.col("link")).alias("link"),
        to_decimal(F.col("area"), 18, 6).alias("area"),
        stripped_or_null(F.col("use")).alias("use"),
        stripped_or_null(F.col("supply")).alias("supply"),
        to_date(F.col("date")).alias("date"),
        F.col("cells_ok"),
    )
