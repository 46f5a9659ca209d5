"""Finding districts in free text with a multi-pattern automaton over all dictionary names."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from landledger.functions.typing import stripped
from landledger.sources import codes
from landledger.workspace import broadcast_if_small, ship_code


def longest_name(names: list[str]):
    """A UDF: the longest of ``names`` that occurs in a text, the earlier one of equally long names, else NULL."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for name in names:
        automaton.add_word(name, len(name))
    automaton.make_automaton()

    def find(text: str | None) -> str | None:
        # Matches are reported by their last character; of one length, the first reported starts first.
        best, at = 0, 0
        for end, length in automaton.iter(text or ""):
            if length > best:
                best, at = length, end + 1
        return text[at - best:at] if best else None

    @pandas_udf("string")
    def located(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield part.map(find, na_action=None).astype(object)

    return located


def locate_districts(records: DataFrame, districts: DataFrame) -> DataFrame:
    """Add ``district_code``, ``city_code`` and ``found_in`` to ``records(district, location)``.

    The district text counts if it names one district. Otherwise the location
    is searched for all names that belong to one code, with and without the
    city before them, and the longest one decides. The names are a dictionary
    of administrative units, which doesn't grow with the records.
    """
    ship_code()
    known = codes.district_codes(districts).where("name != ''")
    names = [r["name"] for r in known.select("name").collect()]
    lookup = lambda name: broadcast_if_small(known.select(F.col("name").alias(f"_{name}"), F.col("code").alias(f"_{name}_code")))
    by_text = records.join(lookup("named"), stripped(records["district"]) == F.col("_named"), "left")
    place = longest_name(names)(F.when(F.col("_named_code").isNull(), F.col("location"))) if names else F.lit(None).cast("string")
    both = by_text.withColumn("_place", place).join(lookup("met"), F.col("_place") == F.col("_met"), "left")
    cities = broadcast_if_small(districts.select(F.col("district_code").alias("_code"), F.col("city_code").alias("_city")).distinct())
    code = F.coalesce("_named_code", "_met_code")
    return both.withColumn("district_code", code).join(cities, F.col("district_code") == F.col("_code"), "left").select(
        *records.columns, "district_code", F.col("_city").alias("city_code"),
        F.when(F.col("_named_code").isNotNull(), "district").when(F.col("_met_code").isNotNull(), "location").alias("found_in"))
