"""As-of lookup: which version of a record was the latest at a given time.

Equi-joins and running maxima only. No row meets all versions of its key, as it
would in a join on a time range, and the history of a hot key is cut into days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_until(asked: DataFrame, versions: DataFrame) -> DataFrame:
    """``(key, at, version)``: for each distinct ``(key, at)`` of ``asked``, the version that held then.

    ``versions`` has ``key``, ``at`` (when the version appeared) and a unique
    ``version`` id. The latest one that isn't after the time asked for holds,
    equal times go to the greater id. Times before the first version are left out,
    and so are null keys and times.
    """
    questions = asked.select("key", "at").distinct().select("key", "at", F.lit(None).cast("struct<at:timestamp_ntz,version:bigint>").alias("v"))
    events = versions.select("key", "at", F.struct("at", F.col("version").cast("bigint").alias("version")).alias("v")).unionAll(
        questions).where("key is not null and at is not null").withColumn("day", F.to_date("at"))
    # What each day inherits from the days before it.
    earlier = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("key", "day").agg(F.max("v").alias("v")).select(
        F.col("key").alias("_key"), F.col("day").alias("_day"), F.max("v").over(earlier).alias("before"))
    # Ordered by time alone, so that a version counts for questions of the same moment.
    same_day = Window.partitionBy("key", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    held = events.select("key", "at", "day", F.col("v").isNull().alias("asked"), F.max("v").over(same_day).alias("now")).where("asked")
    found = held.join(days, (held["key"] == days["_key"]) & (held["day"] == days["_day"]))
    return found.select("key", "at", F.coalesce("now", "before")["version"].alias("version")).where("version is not null")
