"""Answer many saved searches in one scan of the records.

Every search gets one *driving key*: the district names it reaches, else the
land-use names, else the supply names, else the signing years of a bounded
date range, else the first two characters of its text condition (a record has
a key for every two characters in a row), else the catch-all key. Each record emits one key of each kind
that some search uses. A single broadcast hash join on the key pairs every
record with the searches that can match it, and the full predicate then
decides. Because a record has one district, one use, one supply and one
year, each (search, record) pair is produced at most once, and records are
not shuffled while the searches stay within the broadcast bound (beyond it,
Spark joins on the key with a shuffle, which adaptive execution splits where
one key is hot). Only searches with
nothing but one character of text, an area or an open date range fall to the
catch-all key, where the cost is records × such searches, as it must be.

The same plan works on a stream of records (a stream-static join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.functions.typing import stripped
from landledger.operators.filters import compare
from landledger.workspace import broadcast_if_small

# Date ranges spanning more years than this go to the catch-all key.
MAX_YEAR_KEYS = 200
# What a search looks at in a record.
RECORD_COLUMNS = ["date4sign", "district", "use", "supply", "idnumber", "location", "area"]
# Pairs of a record and a search per task, met or not, when matches are grouped where they are found.
PAIRS_PER_TASK = 10_000_000


def _members(scope: DataFrame, kind: str | None = None) -> DataFrame:
    if kind is not None:
        scope = scope.where(F.col("kind") == F.lit(kind))
    return scope.groupBy("name").agg(F.collect_set("member").alias("members"))


def search_plans(typed_searches: DataFrame, district_scope: DataFrame, category_scope: DataFrame) -> DataFrame:
    """Non-empty typed searches with the record names each category condition reaches."""
    s = typed_searches.where(~F.col("empty"))
    for col, scope in (("district", _members(district_scope)),
                       ("use", _members(category_scope, "use")),
                       ("supply", _members(category_scope, "supply"))):
        m = broadcast_if_small(scope.select(F.col("name").alias(f"_{col}_n"), F.col("members").alias(f"{col}_members")))
        s = s.join(m, s[col] == m[f"_{col}_n"], "left").drop(f"_{col}_n").withColumn(
            f"{col}_members",
            F.when(F.col(col).isNotNull(), F.coalesce(F.col(f"{col}_members"), F.array().cast("array<string>"))),
        )
    return s


def _search_keys(plans: DataFrame) -> DataFrame:
    y_from, y_to = F.year("date_from"), F.year("date_to")
    bounded = F.col("date_from").isNotNull() & F.col("date_to").isNotNull() & (y_to - y_from < MAX_YEAR_KEYS)
    years = F.when(bounded & (y_to >= y_from), F.sequence(y_from, y_to)).otherwise(F.array().cast("array<int>"))
    keys = (
        F.when(F.col("district").isNotNull(), F.transform("district_members", lambda m: F.concat(F.lit("d|"), m)))
        .when(F.col("use").isNotNull(), F.transform("use_members", lambda m: F.concat(F.lit("u|"), m)))
        .when(F.col("supply").isNotNull(), F.transform("supply_members", lambda m: F.concat(F.lit("s|"), m)))
        .when(bounded, F.transform(years, lambda y: F.concat(F.lit("y|"), y.cast("string"))))
        .when(F.length("location") >= 2, F.array(F.concat(F.lit("l|"), F.substring("location", 1, 2))))
        .when(F.length("idnumber") >= 2, F.array(F.concat(F.lit("i|"), F.substring("idnumber", 1, 2))))
        .otherwise(F.array(F.lit("*")))
    )
    return plans.withColumn("_key", F.explode(keys))


def _record_keys(records: DataFrame, date_col: str, kinds: set[str] | None = None) -> DataFrame:
    """Each record once per driving key of the ``kinds`` (all of them when None)."""
    def pairs(kind: str, text: str):
        # Every two characters in a row, once each.
        starts = F.when(F.length(text) >= 2, F.sequence(F.lit(1), F.length(text) - 1))
        return F.coalesce(F.array_distinct(F.transform(starts, lambda i: F.concat(F.lit(kind), F.col(text).substr(i, F.lit(2))))),
                          F.array().cast("array<string>"))

    by_kind = {
        "d": F.array(F.concat(F.lit("d|"), stripped("district"))),
        "u": F.array(F.concat(F.lit("u|"), stripped("use"))),
        "s": F.array(F.concat(F.lit("s|"), stripped("supply"))),
        "y": F.array(F.concat(F.lit("y|"), F.year(date_col).cast("string"))),
        "l": pairs("l|", "location"),
        "i": pairs("i|", "idnumber"),
        "*": F.array(F.lit("*")),
    }
    wanted = [k for kind, k in by_kind.items() if kinds is None or kind in kinds]
    keys = F.concat(*wanted) if wanted else F.array().cast("array<string>")
    return records.withColumn("_key", F.explode(F.filter(keys, lambda k: k.isNotNull())))


def key_kinds(keyed_searches: DataFrame) -> set[str]:
    """The driving-key kinds the searches use: at most seven values, so collecting them is bounded."""
    rows = keyed_searches.select(F.substring("_key", 1, 1).alias("k")).distinct().collect()
    return {r.k for r in rows}


def matches_search(date_col: str = "date4sign"):
    """The full predicate of a (record, search) pair, with the search's columns prefixed ``q_``."""
    def cond(c, test):
        return F.col(f"q_{c}").isNull() | test

    return (
        cond("date_from", F.col(date_col) >= F.col("q_date_from"))
        & cond("date_to", F.col(date_col) <= F.col("q_date_to"))
        & cond("district", F.array_contains("q_district_members", stripped("district")))
        & cond("use", F.array_contains("q_use_members", stripped("use")))
        & cond("supply", F.array_contains("q_supply_members", stripped("supply")))
        & cond("idnumber", F.col("idnumber").contains(F.col("q_idnumber")))
        & cond("location", F.col("location").contains(F.col("q_location")))
        & (F.col("q_area_op").isNull() | F.col("q_area_value").isNull()
           | compare(F.col("area"), F.col("q_area_op"), F.col("q_area_value")))
    )


def search_many(records: DataFrame, plans: DataFrame, date_col: str = "date4sign",
                search_cols=("search_id", "sort"), broadcast: bool = True) -> DataFrame:
    """(search, record) pairs for every record meeting every present condition of a search.

    ``records`` carries typed district, use, supply, idnumber, location, area and
    the date column; ``plans`` comes from :func:`search_plans`. The result has
    the record's columns plus ``search_id`` and the other ``search_cols``.
    """
    keyed = _search_keys(plans)
    kinds = None if records.isStreaming else key_kinds(keyed)
    q = keyed.select([F.col(c).alias(f"q_{c}") for c in keyed.columns])
    if broadcast:
        q = broadcast_if_small(q)
    r = _record_keys(records, date_col, kinds)
    joined = r.join(q, r["_key"] == q["q__key"]).where(matches_search(date_col))
    extra = [F.col(f"q_{c}").alias(c) for c in search_cols]
    return joined.select(*extra, *[F.col(c) for c in records.columns])


def match_tasks(n_records: int, plans: DataFrame) -> int:
    """How many tasks should match ``n_records`` with ``plans``, so that each can group its matches in memory."""
    cores = plans.sparkSession.sparkContext.defaultParallelism
    return max(cores, -(-n_records * plans.count() // PAIRS_PER_TASK))
