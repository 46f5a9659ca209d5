"""Reports and exports over the current detail records.

The current record of a parcel is its newest fetched page that holds the
record table. All jobs here start from those records, cleaned and typed.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landledger.functions.typing import stripped
from landledger.operators import clean, latest, matching, ranking
from landledger.plans import inputs as I
from landledger.plans.inputs import load
from landledger.schemas import TYPED_RECORD_FIELDS
from landledger.sources import codes, feeds as FD
from landledger.sources.searches import write_search_files
from landledger.workspace import broadcast_if_small, checkpointed, run_dir

NO_DATE = datetime.date(1900, 1, 1)


def _records(spark: SparkSession, base: str) -> DataFrame:
    return I.current_records(I.parsed_details(spark, base))


def _real(col: str) -> Column:
    """A date column without the 1900-01-01 placeholder."""
    return F.when(F.col(col) != F.lit(NO_DATE), F.col(col))


def late_construction(spark: SparkSession, base: str) -> DataFrame:
    """Building stages that began or ended later than agreed, or were overdue when the page was fetched."""
    stages = F.explode(F.array(*[
        F.struct(F.lit(stage).alias("stage"), _real(f"time4{stage}_plan").alias("planned"),
                 _real(f"time4{stage}_reality").alias("actual"))
        for stage in ("commencement", "completion")
    ])).alias("s")
    rows = _records(spark, base).select("url", "fetched_at", "district", "holder", "area", stages).select("*", "s.*")
    days = F.datediff(F.coalesce("actual", F.to_date("fetched_at")), "planned")
    return rows.withColumn("days_late", days).where("days_late >= 1").select(
        "url", "stage", "planned", "actual", "days_late", "district", "holder", "area")


def contradictory_records(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Records that contradict themselves or one another, one row for each rule they break.

    The offending records are also written to a quarantine below ``target``
    (by default a fresh folder), so that reports can leave them out.
    """
    rec = checkpointed(_records(spark, base))
    fetched = F.to_date("fetched_at")
    amounts = F.transform("paid_plan", lambda e: e["amount"])
    paid = F.aggregate(amounts, F.lit(0).cast("decimal(30,4)"), lambda a, x: (a + x).cast("decimal(30,4)"))
    broken = {
        "plot_ratio": F.col("plot_ratio_minimum") > F.col("plot_ratio_maximum"),
        "plan_order": _real("time4completion_plan") < _real("time4commencement_plan"),
        "reality_order": _real("time4completion_reality") < _real("time4commencement_reality"),
        "future_date": F.greatest(*[_real(c) for c in ("date4sign", "time4commencement_reality",
                                                       "time4completion_reality")]) > fetched,
        "payment_sum": (F.size("paid_plan") > 0) & F.forall(amounts, lambda a: a.isNotNull())
                       & (F.abs(paid - F.col("price")) > F.size("paid_plan") * F.lit("0.0001").cast("decimal(10,4)")),
    }
    own = rec.select("url", "fetch_id", F.explode(F.filter(
        F.array(*[F.when(test, F.lit(rule)) for rule, test in broken.items()]), lambda r: r.isNotNull())).alias("rule"))
    # Counting per number first keeps a number shared by very many records from meeting itself.
    number = rec.select("url", "fetch_id", stripped("idnumber").alias("number")).where("number != ''")
    shared = number.groupBy("number").count().where("count > 1").select("number")
    found = checkpointed(own.unionByName(number.join(shared, "number", "left_semi").select(
        "url", "fetch_id", F.lit("shared_idnumber").alias("rule"))))
    target = target or run_dir(spark, "contradictory_records")
    rec.join(found.select("url").distinct(), "url", "left_semi").write.parquet(f"{target}/quarantine")
    return found.select("url", "rule", "fetch_id")


def land_supply_report(spark: SparkSession, base: str) -> DataFrame:
    """Parcels, area and price per signing year, city and land-use class, with subtotals at each level."""
    land_codes, districts = load(spark, base, "land_codes"), load(spark, base, "districts")
    city = codes.district_codes(districts).join(
        districts.select(F.col("district_code").alias("code"), "city_code"), "code").select(
        F.col("name").alias("_district"), "city_code")
    ancestors = codes.expand_hierarchy(land_codes).where("kind = 'use'").groupBy("code").agg(
        F.min_by("ancestor_code", F.struct(F.length("ancestor_code"), "ancestor_code")).alias("use_class"))
    use = codes.category_codes(land_codes).where("kind = 'use'").join(ancestors, "code").select(
        F.col("name").alias("_use"), "use_class")
    rec = _records(spark, base)
    rec = rec.join(broadcast_if_small(city), stripped(rec["district"]) == F.col("_district"), "left").join(
        broadcast_if_small(use), stripped(rec["use"]) == F.col("_use"), "left")
    unit = F.when((F.col("area") > 0) & (F.col("price") > 0), F.col("price").cast("double") / F.col("area").cast("double"))
    rec = rec.select("url", F.year("date4sign").alias("sign_year"), "city_code", "use_class", "area", "price",
                     unit.alias("unit"))
    keys = ["sign_year", "city_code", "use_class"]
    levels = F.explode(F.array(*[F.struct(F.lit(n).alias("level"), *[
        (F.col(k) if i < n else F.lit(None).cast(rec.schema[k].dataType)).alias(k) for i, k in enumerate(keys)])
        for n in range(4)])).alias("g")
    rows = checkpointed(rec.select(levels, "url", "area", "price", "unit").select("g.*", "url", "area", "price", "unit"))
    group = ["level", *keys]
    totals = rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_parcels"), F.sum("area").cast("decimal(28,6)").alias("area"),
        F.sum("price").cast("decimal(30,4)").alias("price"), F.count("unit").alias("_n"))
    # The median comes from ranks, so that the grand total needs no task with all values.
    ranked = ranking.number_rows(rows.where("unit is not null").select(*group, "unit", "url"), group,
                                 [F.col("unit").asc(), F.col("url").asc()])
    t = totals.select(*[F.col(c).alias(f"_t_{c}") for c in group], "_n")
    same = F.lit(True)
    for c in group:
        same = same & ranked[c].eqNullSafe(t[f"_t_{c}"])
    middle = ranked.join(t, same & F.col("rank").isin(F.floor((F.col("_n") + 1) / 2), F.ceil((F.col("_n") + 1) / 2)))
    medians = middle.groupBy(*group).agg(F.avg("unit").alias("unit_price")).select(
        *[F.col(c).alias(f"_m_{c}") for c in group], "unit_price")
    same = F.lit(True)
    for c in group:
        same = same & totals[c].eqNullSafe(medians[f"_m_{c}"])
    return totals.join(medians, same, "left").select(*group, "n_parcels", "area", "price", "unit_price")


def export_detail_records(spark: SparkSession, base: str, target: str | None = None, encoding: str = "GBK") -> DataFrame:
    """The current record of every detail page, written as JSON lines to ``target`` and read back.

    ``target`` is a folder that does not exist yet, by default a fresh one
    below the shared folder. ``paid_plan`` is written as an object from term to
    the list of its other texts.
    """
    rec = latest.latest_records(clean.clean_details(I.parsed_details(spark, base), keep=("fetch_id", "fetched_at", "url")))
    plan = F.map_from_entries(F.transform("paid_plan", lambda e: F.struct(e["term"], F.coalesce(
        e["fields"], F.array().cast("array<string>")))))
    fields = [f for f in TYPED_RECORD_FIELDS]
    out = rec.select(*[plan.alias(f) if f == "paid_plan" else F.col(f) for f in fields])
    target = target or run_dir(spark, "export_detail_records") + "/feed"
    FD.write_feed(out, target, encoding)
    schema = T.StructType([T.StructField(f, T.MapType(T.StringType(), T.ArrayType(T.StringType()))
                                         if f == "paid_plan" else T.StringType()) for f in fields])
    back = FD.read_json_lines(spark, target, schema, encoding)
    entries = F.transform(F.map_entries("paid_plan"), lambda e: F.struct(e["key"].alias("term"), e["value"].alias("fields")))
    return back.select(*[entries.alias(f) if f == "paid_plan" else F.col(f) for f in fields])


def split_large_searches(spark: SparkSession, base: str, page_size: int = 30, max_pages: int = 200,
                         target: str | None = None) -> DataFrame:
    """Every saved search cut into date ranges whose matches fit on the pages that the portal shows.

    The parts are also written as search documents to ``target`` (by default a
    fresh folder), so that they can be crawled like any saved search.
    """
    limit = page_size * max_pages
    matches = matching.search_many(I.current_feed(spark, base), I.search_plans(spark, base))
    days = matches.where("date4sign is not null").groupBy("search_id", F.col("date4sign").alias("day")).agg(
        F.count(F.lit(1)).alias("n"))
    # One entry for each calendar day at most, so a search's days always fit in one row.
    listed = days.groupBy("search_id").agg(F.sort_array(F.collect_list(F.struct("day", "n"))).alias("days"))
    none = F.array().cast("array<struct<day:date,n:bigint>>")

    def pack(parts, d):
        last = F.element_at(parts, -1)
        joined = F.concat(F.slice(parts, 1, F.size(parts) - 1),
                          F.array(F.struct(last["day"].alias("day"), (last["n"] + d["n"]).alias("n"))))
        return F.when(F.size(parts) == 0, F.array(d)).when(last["n"] + d["n"] <= limit, joined).otherwise(
            F.concat(parts, F.array(d)))

    searches = I.typed_searches(spark, base).where("not empty").select("search_id", "date_from", "date_to")
    packed = searches.join(listed, "search_id", "left").withColumn(
        "parts", F.aggregate(F.coalesce("days", none), none, pack))
    blank = F.array(F.struct(F.lit(None).cast("date").alias("day"), F.lit(0).cast("bigint").alias("n")))
    rows = packed.withColumn("parts", F.when(F.size("parts") == 0, blank).otherwise(F.col("parts"))).select(
        "*", F.posexplode("parts").alias("p", "part_of"))
    following = F.get(F.col("parts"), F.col("p") + 1)["day"]
    out = checkpointed(rows.select(
        "search_id", (F.col("p") + 1).cast("int").alias("part"),
        F.when(F.col("p") == 0, F.col("date_from")).otherwise(F.col("part_of.day")).alias("date_from"),
        F.when(F.col("p") == F.size("parts") - 1, F.col("date_to")).otherwise(F.date_sub(following, 1)).alias("date_to"),
        F.col("part_of.n").alias("n_matches"), (F.col("part_of.n") <= limit).alias("fits")))
    raw = load(spark, base, "searches").drop("date_range")
    text = lambda c: F.coalesce(F.date_format(c, "yyyy-MM-dd"), F.lit(""))
    ends = F.when(F.col("date_from").isNull() & F.col("date_to").isNull(), "").otherwise(
        F.concat(text("date_from"), F.lit("~"), text("date_to")))
    documents = raw.join(out, "search_id").withColumn("date_range", ends).withColumn(
        "search_id", F.concat("search_id", F.lit("-"), F.col("part").cast("string")))
    target = target or run_dir(spark, "split_large_searches") + "/searches"
    write_search_files(documents, target)
    return out


def estimate_land_prices(spark: SparkSession, base: str, folds: int = 10) -> DataFrame:
    """A price for every parcel with an area, learned from the parcels sold.

    Prices are compared per unit of area, on a logarithmic scale. An estimate
    starts from the mean of all sold parcels and is moved, step by step, by what
    parcels of the same use, supply method, district and grade differ from it;
    rare values move it less. Parcels fall into folds by URL, and each fold is
    estimated from the other folds alone, so no price bears on its own estimate.
    """
    rec = _records(spark, base).where("area > 0")
    sold = F.coalesce(F.col("price") > 0, F.lit(False))
    kinds = ["use", "supply", "district", "grade"]
    size = F.round(F.log("area") * 2).cast("string")
    rows = checkpointed(rec.select(
        "url", "area", "price", sold.alias("sold"), F.pmod(F.xxhash64("url"), F.lit(folds)).cast("int").alias("fold"),
        *[F.coalesce(k, F.lit("")).alias(k) for k in kinds], size.alias("size"),
        F.when(sold, F.log(F.col("price").cast("double") / F.col("area").cast("double"))).alias("value")))
    fold_ids = spark.range(folds).select(F.col("id").cast("int").alias("for_fold"))
    taught = rows.where("sold").join(F.broadcast(fold_ids), F.col("for_fold") != F.col("fold"))
    mean = taught.groupBy("for_fold").agg(F.avg("value").alias("guess"))
    left = taught.join(F.broadcast(mean), "for_fold").withColumn("rest", F.col("value") - F.col("guess"))
    out = rows.join(F.broadcast(mean.withColumnRenamed("for_fold", "fold")), "fold", "left")
    for kind in [*kinds, "size"]:
        step = left.groupBy("for_fold", kind).agg((F.sum("rest") / (F.count(F.lit(1)) + 3)).alias("step"))
        left = checkpointed(left.join(step, ["for_fold", kind]).withColumn("rest", F.col("rest") - F.col("step")).drop("step"))
        out = out.join(step.withColumnRenamed("for_fold", "fold"), ["fold", kind], "left").withColumn(
            "guess", F.col("guess") + F.coalesce("step", F.lit(0.0))).drop("step")
    return out.select("url", "area", "price", "sold", (F.exp("guess") * F.col("area").cast("double")).alias("estimate"))
