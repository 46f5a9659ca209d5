"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.workspace import checkpointed, release_unused

# A round reads its links in so many tasks at least, and in one more for so many links.
LEAST_TASKS = 8
TASK_LINKS = 50_000


def _pull(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point neighbours of each node at the smallest node of its neighbourhood.

    ``larger_only`` moves the neighbours above the node (large star), else the
    node and its neighbours below it (small star). The minimum is an aggregate
    that combines before the shuffle, and the joins spread a hot node over
    tasks, so no neighbourhood is ever gathered.
    """
    if larger_only:
        both = links.select(F.col("low").alias("node"), F.col("high").alias("other")).unionAll(
            links.select(F.col("high").alias("node"), F.col("low").alias("other")))
        least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("root"))
        moved = both.where("other > node").join(least, "node").select(
            F.col("root").alias("low"), F.col("other").alias("high"))
    else:
        least = links.groupBy("high").agg(F.min("low").alias("root"))
        pairs = links.join(least, "high")
        moved = pairs.select(F.col("root").alias("low"), F.col("low").alias("high")).unionAll(
            least.select(F.col("root").alias("low"), "high"))
    return moved.where("low < high").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(low, high)``, with the smallest reachable node as component.

    Rows need ``low < high``. Large and small stars alternate until the links no
    longer change; each round is checkpointed, so a lost executor repeats one
    round at most. An empty table gives an empty result.
    """
    state = None
    links = checkpointed(links.select("low", "high").distinct())
    while True:
        after = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if after == state or not after[0]:
            break
        state = after
        links = links.coalesce(LEAST_TASKS + after[0] // TASK_LINKS)
        links = checkpointed(_pull(_pull(links, True), False))
        release_unused(links.sparkSession)
    roots = links.groupBy("high").agg(F.min("low").alias("component"))
    return roots.select(F.col("high").alias("node"), "component").unionAll(
        roots.select(F.col("component").alias("node"), "component").distinct())
