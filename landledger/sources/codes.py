"""Code dictionaries: land use, supply method and districts.

Dictionaries are small and fixed in size; the tables derived here are joined
to records with size-checked broadcasts, so records are never shuffled for a
lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.workspace import broadcast_if_small


def read_code_file(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """A name → code JSON object file as rows of the code table, in entry order.

    Duplicate names are all kept, each with its own ordinal, so the later
    entry can win on resolution while every code stays searchable. The parent
    of a code of digits is its longest proper prefix that is itself a code.
    """
    text = spark.read.text(path, wholetext=True)
    entries = text.select(F.posexplode(F.map_entries(F.from_json("value", "map<string,string>"))).alias("pos", "e"))
    codes = entries.select(
        F.lit(kind).alias("kind"), (F.col("pos") + 1).cast("int").alias("ordinal"),
        F.col("e.key").alias("name"), F.col("e.value").alias("code"),
    )
    prefixes = codes.where(F.col("code").rlike("^[0-9]+$")).select(
        "ordinal", "code", F.explode(F.sequence(F.lit(1), F.length("code") - 1)).alias("n")
    ).where("n >= 1").select("ordinal", F.expr("substring(code, 1, n)").alias("prefix"), "n")
    known = codes.select(F.col("code").alias("prefix")).distinct()
    parents = prefixes.join(broadcast_if_small(known), "prefix").groupBy("ordinal").agg(
        F.max_by("prefix", "n").alias("parent_code")
    )
    return codes.join(parents, "ordinal", "left").select("kind", "ordinal", "name", "code", "parent_code")


def read_codes(land_codes: DataFrame) -> DataFrame:
    """One row per (kind, name): the later entry's code, entry count and all codes in order."""
    return land_codes.dropDuplicates(["kind", "ordinal"]).groupBy("kind", "name").agg(
        F.max_by("code", "ordinal").alias("code"),
        F.count(F.lit(1)).cast("int").alias("n_entries"),
        F.transform(F.sort_array(F.collect_list(F.struct("ordinal", "code"))), lambda x: x["code"]).alias("all_codes"),
    )


def expand_hierarchy(land_codes: DataFrame) -> DataFrame:
    """Pair every code with itself and each ancestor within its kind.

    A code of digits only is an ancestor of the longer codes of its kind that
    start with it; a code with a letter is an ancestor only of itself. The
    ancestors of a code are found among its prefixes with an equi-join, not a
    comparison of every pair.
    """
    codes = land_codes.select("kind", "code", "name").distinct()
    prefixes = codes.select(
        "kind", "code", "name",
        F.explode(F.sequence(F.lit(1), F.length("code"))).alias("n"),
    ).withColumn("prefix", F.expr("substring(code, 1, n)"))
    anc = codes.select(
        F.col("kind").alias("a_kind"), F.col("code").alias("ancestor_code"), F.col("name").alias("ancestor_name")
    )
    joined = prefixes.join(
        broadcast_if_small(anc),
        (prefixes.kind == anc.a_kind) & (prefixes.prefix == anc.ancestor_code),
    ).where(F.col("ancestor_code").rlike("^[0-9]+$") | (F.col("ancestor_code") == F.col("code")))
    return joined.select("kind", "code", "name", "ancestor_code", "ancestor_name").distinct()


def category_scope(land_codes: DataFrame) -> DataFrame:
    """(kind, name, member): record names a search by ``name`` reaches, through every code of the name."""
    h = expand_hierarchy(land_codes)
    return h.select("kind", F.col("ancestor_name").alias("name"), F.col("name").alias("member")).distinct()


def category_codes(land_codes: DataFrame) -> DataFrame:
    """(kind, name, code): the code a name resolves to; the later entry wins."""
    return read_codes(land_codes).select("kind", "name", "code")


def expand_districts(districts: DataFrame) -> DataFrame:
    """Pair every district name form with its own code and its city's code."""
    is_district = F.length("district_code") > F.length("city_code")
    d = districts.where(is_district)
    full = F.concat("city_name", "district_name")
    pairs = [
        d.select(F.col("district_name").alias("member_name"), F.col("district_code").alias("ancestor_code")),
        d.select(F.col("district_name").alias("member_name"), F.col("city_code").alias("ancestor_code")),
        d.select(full.alias("member_name"), F.col("district_code").alias("ancestor_code")),
        d.select(full.alias("member_name"), F.col("city_code").alias("ancestor_code")),
        districts.where(F.col("district_code") == F.col("city_code")).select(
            F.col("district_name").alias("member_name"), F.col("district_code").alias("ancestor_code")
        ),
    ]
    out = pairs[0]
    for p in pairs[1:]:
        out = out.unionByName(p)
    return out.distinct()


def district_scope(districts: DataFrame) -> DataFrame:
    """(name, member): record district names that a search by ``name`` reaches.

    A known name reaches itself; a city name also reaches each of its district
    names, bare and prefixed with the city name. Unknown names reach nothing.
    """
    is_district = F.length("district_code") > F.length("city_code")
    d = districts.where(is_district)
    full = F.concat("city_name", "district_name")
    known = (
        districts.select(F.col("district_name").alias("name"))
        .unionByName(districts.select(F.col("city_name").alias("name")))
        .unionByName(d.select(full.alias("name")))
    )
    parts = [
        known.select("name", F.col("name").alias("member")),
        d.select(F.col("city_name").alias("name"), F.col("district_name").alias("member")),
        d.select(F.col("city_name").alias("name"), full.alias("member")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def district_codes(districts: DataFrame) -> DataFrame:
    """(name, code): names that identify exactly one district code, bare or city-prefixed."""
    forms = districts.select(F.col("district_name").alias("name"), "district_code").unionByName(
        districts.select(F.concat("city_name", "district_name").alias("name"), "district_code")
    )
    return forms.groupBy("name").agg(
        F.countDistinct("district_code").alias("n"), F.min("district_code").alias("code")
    ).where("n = 1").select("name", "code")


def district_name_codes(districts: DataFrame) -> DataFrame:
    """(name, code): bare district names (cities included) with exactly one code."""
    return districts.groupBy(F.col("district_name").alias("name")).agg(
        F.countDistinct("district_code").alias("n"), F.min("district_code").alias("code")
    ).where("n = 1").select("name", "code")
