"""Search predicates over typed records.

Each filter keeps every passing input row once per occurrence; a NULL tested
field fails. Category filters are semi joins against the dictionary-derived
scope tables (broadcast after a size check), so records are never multiplied
and never shuffled.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landledger.functions.typing import stripped
from landledger.workspace import broadcast_if_small

AREA_OPS = ("=", "<>", "<", "<=", ">", ">=")


def _given(v) -> bool:
    return v is not None and v != ""


def compare(c: Column, op, value) -> Column:
    """``c op value`` for the six area operators; ``op`` and ``value`` may be columns."""
    if isinstance(op, str):
        if op not in AREA_OPS:
            raise ValueError(f"unknown operator {op!r}")
        v = value if isinstance(value, Column) else F.lit(Decimal(str(value)))
        return {"=": c == v, "<>": c != v, "<": c < v, "<=": c <= v, ">": c > v, ">=": c >= v}[op]
    return (
        F.when(op == "=", c == value).when(op == "<>", c != value).when(op == "<", c < value)
        .when(op == "<=", c <= value).when(op == ">", c > value).when(op == ">=", c >= value)
    )


def filter_date(df: DataFrame, start=None, end=None, col: str = "date4sign",
                year_col: str = "sign_year") -> DataFrame:
    """Signing date within a range open at either end; both ends inclusive.

    On a table stored by signing year (a ``year_col`` partition column), the
    matching year bounds are added too, so only those partitions are read.
    """
    by_year = year_col in df.columns
    if _given(start):
        df = df.where(F.col(col) >= F.lit(start).cast("date"))
        if by_year:
            df = df.where(F.col(year_col) >= F.year(F.lit(start).cast("date")))
    if _given(end):
        df = df.where(F.col(col) <= F.lit(end).cast("date"))
        if by_year:
            df = df.where(F.col(year_col) <= F.year(F.lit(end).cast("date")))
    return df


def filter_area(df: DataFrame, op: str = ">=", value=5, col: str = "area") -> DataFrame:
    """Area compared exactly, as decimals, with a number."""
    return df.where(compare(F.col(col), op, value))


def filter_idnumber(df: DataFrame, text: str, col: str = "idnumber") -> DataFrame:
    """Supervision number contains ``text`` (literal, case-sensitive, untrimmed)."""
    return df.where(F.col(col).contains(F.lit(text)))


def filter_location(df: DataFrame, text: str, col: str = "location") -> DataFrame:
    """Location contains ``text`` (literal, case-sensitive, no normalisation)."""
    return df.where(F.col(col).contains(F.lit(text)))


def _semi_by_members(df: DataFrame, col: str, members: DataFrame) -> DataFrame:
    m = broadcast_if_small(members.select(F.col("member").alias("_member")).distinct())
    return df.join(m, stripped(df[col]) == m["_member"], "left_semi")


def filter_district(df: DataFrame, name: str, district_scope: DataFrame, col: str = "district") -> DataFrame:
    """Records in a named district or city, including its subdivisions."""
    return _semi_by_members(df, col, district_scope.where(F.col("name") == F.lit(name)))


def filter_category(df: DataFrame, kind: str, name: str, category_scope: DataFrame, col: str) -> DataFrame:
    """Records whose category lies under any code of ``name`` (leaf or class)."""
    members = category_scope.where((F.col("kind") == F.lit(kind)) & (F.col("name") == F.lit(name)))
    return _semi_by_members(df, col, members)


def filter_use(df: DataFrame, name: str, category_scope: DataFrame, col: str = "use") -> DataFrame:
    return filter_category(df, "use", name, category_scope, col)


def filter_supply(df: DataFrame, name: str, category_scope: DataFrame, col: str = "supply") -> DataFrame:
    return filter_category(df, "supply", name, category_scope, col)


def search_records(df: DataFrame, district_scope: DataFrame, category_scope: DataFrame, *,
                   start=None, end=None, district=None, use=None, supply=None, idnumber=None,
                   location=None, area_op=None, area_value=None, date_col: str = "date4sign") -> DataFrame:
    """Records meeting every given condition; NULL or '' conditions are skipped."""
    df = filter_date(df, start, end, date_col)
    if _given(district):
        df = filter_district(df, district, district_scope)
    if _given(use):
        df = filter_use(df, use, category_scope)
    if _given(supply):
        df = filter_supply(df, supply, category_scope)
    if _given(idnumber):
        df = filter_idnumber(df, idnumber)
    if _given(location):
        df = filter_location(df, location)
    if _given(area_op) and area_value is not None and area_value != "":
        df = filter_area(df, area_op, area_value)
    return df


def filter_domains(df: DataFrame, domains, host_col: str = "host") -> DataFrame:
    """Keep rows whose host is an allowed domain or one of its subdomains."""
    host = F.lower(F.col(host_col))
    cond = F.lit(False)
    for d in domains:
        d = d.lower()
        cond = cond | (host == F.lit(d)) | host.endswith(F.lit("." + d))
    return df.where(F.col(host_col).isNotNull() & cond)
