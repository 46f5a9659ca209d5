"""Line de-duplication over a tree of log templates, in native expressions.

Variable fields (tokens that hold a digit or an ``@``: dates, amounts,
addresses, ids) are replaced by a wildcard, and lines that are then equal are
instances of one template. Fields that vary without a digit, such as names,
places and edited words, are found in a tree: its first level is the number of
tokens, its second the runs of neighbouring tokens that make up a line. There
is one run more than tokens may differ, so two lines of one template have a run
in common and meet below it, wherever they differ; the first run holds the
leading tokens. Lines that meet are compared token by token with the first line
there, and the few that differ become wildcards of its template, which then
fits further lines. Templates that match one another, directly or over others,
are one. A template that recurs across documents stays in the document where it
first occurs and is dropped from all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landledger.llm.components import connected_components
from landledger.llm.words import SPACES, unused
from landledger.workspace import BROADCAST_MAX_ROWS, broadcast_if_small, checkpointed, release_unused

# Whole tokens that hold a digit or "@"; possessive, so long tokens cost one pass.
VARIABLE = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+"
WILDCARD = "<*>"
# A template with wildcards needs so many constant tokens, and more of them than wildcards.
LEAST_TOKENS = 3
# Wildcards aside, one token in so many may differ between lines of a template.
TOKENS_PER_CHANGE = 5
# Rows from which on a template is joined apart from the others when these are too many to broadcast.
FREQUENT_ROWS = 10_000
# A copy has this share of its own and the original's text in common with it, lines from elsewhere aside.
COPY_PERCENT = 75


def _tokens(line: Column) -> Column:
    return F.filter(F.split(line, SPACES), lambda t: t != "")


def _constant(token: Column) -> Column:
    return ~token.rlike("[0-9@]") & (token != WILDCARD)


def with_template(lines: DataFrame, least_tokens: int = LEAST_TOKENS) -> DataFrame:
    """Add ``tokens``, ``n_tokens``, ``runs`` (a hash for each run of tokens) and ``template`` (their hash) to ``line``s.

    A line gets wildcards only where ``least_tokens`` tokens and more than half of them stay constant; others, such as
    the rows of a table of numbers, are their own templates. Blank lines are left out.
    """
    cut = lines.where(F.col("line").rlike(r"[^\x20\x09-\x0D]")).withColumn("general", F.when(
        F.col("line").rlike("[0-9@]"), _tokens(F.regexp_replace("line", VARIABLE, WILDCARD))))
    constant = F.size(F.filter("general", lambda t: t != WILDCARD))
    cut = cut.withColumn("tokens", F.when((constant >= least_tokens) & (constant * 2 > F.size("general")), F.col("general")).otherwise(
        _tokens(F.col("line")))).withColumn("n_tokens", F.size("tokens"))
    last = F.floor(F.col("n_tokens") / TOKENS_PER_CHANGE).cast("int")
    start = lambda i: F.floor(i * F.col("n_tokens").cast("long") / (last + 1)).cast("int")
    runs = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(
        F.slice("tokens", start(i) + 1, start(i + 1) - start(i))))
    return cut.withColumn("runs", runs).withColumn("template", F.xxhash64("n_tokens", "runs"))


def similar_templates(docs: DataFrame, placed: DataFrame, least_tokens: int = LEAST_TOKENS) -> DataFrame:
    """``(template, root)`` of all templates that match others; those with one root are the same."""
    path = ["n_tokens", "place", "run"]
    runs = placed.where(F.col("n_tokens") >= TOKENS_PER_CHANGE).select(
        "template", "doc_id", "position", "n_tokens", F.posexplode("runs").alias("place", "run"))
    shared = checkpointed(runs.groupBy(*path).agg(F.min("template").alias("a"), F.max("template").alias("b")).where(
        "a != b").select(*path))
    met = checkpointed(runs.join(broadcast_if_small(shared), path).groupBy(*path, "template").agg(
        F.min(F.struct("doc_id", "position")).alias("at")))
    first = met.groupBy(*path).agg(F.min(F.struct("at", "template")).alias("first"))
    pairs = checkpointed(met.join(first, path).where(F.col("template") != F.col("first.template")).select(
        "template", "at", "first").distinct())
    # Only the lines to compare are read again.
    wanted = checkpointed(pairs.select(F.explode(F.array("at", "first.at")).alias("at")).groupBy(
        F.col("at.doc_id").alias("doc_id")).agg(F.collect_set("at.position").alias("positions")))
    lines = docs.join(broadcast_if_small(wanted), "doc_id").select(
        "positions", F.posexplode(F.split("text", "\n")).alias("position", "line")).where(
        F.array_contains("positions", F.col("position")))
    tokens = checkpointed(with_template(lines.select("line"), least_tokens).select("template", "tokens").dropDuplicates(["template"]))
    both = pairs.select("template", F.col("first.template").alias("first")).distinct().join(
        tokens.withColumnRenamed("tokens", "a"), "template").join(
        tokens.select(F.col("template").alias("first"), F.col("tokens").alias("b")), "first")
    places = lambda test: F.filter(F.transform(F.arrays_zip("a", "b"), lambda t, i: F.when(test(t["a"], t["b"]), i)), lambda i: i.isNotNull())
    links = matching_templates(checkpointed(both.select(
        "template", "first", F.size("a").alias("n"), places(lambda x, y: x != y).alias("changed"),
        places(lambda x, y: (x == y) & _constant(x)).alias("constant"))), least_tokens)
    return connected_components(links.select(F.least("template", "first").alias("low"), F.greatest("template", "first").alias("high"))).select(
        F.col("node").alias("template"), F.col("component").alias("root"))


def matching_templates(pairs: DataFrame, least_tokens: int = LEAST_TOKENS) -> DataFrame:
    """The pairs of a line and the first line on its path, ``(template, first)``, that have one template.

    ``pairs`` has the places where the two differ (``changed``) and where both
    have one constant token. A place at which a matching line differs becomes a
    wildcard of the first line's template. Wildcards may be any token, so more
    lines can match then, until no more do.
    """
    state, n = pairs.withColumn("matched", F.lit(False)), 0
    while True:
        gained = state.where("matched").select("first", F.explode("changed").alias("place")).groupBy("first").agg(
            F.collect_set("place").alias("gained"))
        wild = F.coalesce("gained", F.array().cast("array<int>"))
        constant = F.size(F.array_except("constant", wild))
        fits = (F.size(F.array_except("changed", wild)) * TOKENS_PER_CHANGE <= F.size("changed") + F.size("constant")) & (
            constant >= least_tokens) & (constant * 2 > F.col("n"))
        state = checkpointed(state.join(gained, "first", "left").select(*pairs.columns, (F.col("matched") | fits).alias("matched")))
        release_unused(state.sparkSession)
        before, n = n, state.where("matched").count()
        if n == before:
            return state.where("matched").select("template", "first")


def with_first(placed: DataFrame, templates: DataFrame) -> DataFrame:
    """Join ``placed`` lines with ``templates(template, first_doc, rows)``, whatever the share of one template.

    Templates are broadcast while they are few. Beyond that, only the frequent
    ones are, of which there can't be many, and the lines of the others are shuffled.
    """
    if templates.count() <= BROADCAST_MAX_ROWS:
        return placed.join(broadcast_if_small(templates), "template")
    frequent = templates.where(F.col("rows") >= FREQUENT_ROWS)
    return placed.join(broadcast_if_small(frequent), "template").unionByName(
        placed.join(templates.where(F.col("rows") < FREQUENT_ROWS), "template"))


def recurring_lines(docs: DataFrame, least_docs: int = 2, least_tokens: int = LEAST_TOKENS, spare_copies: bool = False) -> DataFrame:
    """``(doc_id, position)`` of each line whose template occurs in an earlier document too.

    Only templates found in ``least_docs`` documents or more count. Lines of
    fewer than ``least_tokens`` constant tokens, or with no more of them than
    of variable ones, count only where they recur token by token. Blank lines
    never count. With ``spare_copies``, a document that is for the most part a
    copy of one earlier document keeps the lines that come from there.
    """
    docs = docs.where("doc_id is not null and text is not null")
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("position", "line"))
    placed = checkpointed(with_template(lines, least_tokens).select("doc_id", "position", "n_tokens", "runs", "template"))
    similar = checkpointed(similar_templates(docs, placed, least_tokens))
    placed = placed.select("doc_id", "position", "n_tokens", "template").join(broadcast_if_small(similar), "template", "left").select(
        "doc_id", "position", "n_tokens", F.coalesce("root", "template").alias("template"))
    # One row for each template and document at most, combined before the shuffle.
    rows = F.count(F.lit(1)).alias("rows")
    if least_docs == 2:
        templates = placed.groupBy("template").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("_last"), rows).where(
            "first_doc < _last")
    else:
        templates = placed.groupBy("template", "doc_id").agg(rows).groupBy("template").agg(
            F.min("doc_id").alias("first_doc"), F.count(F.lit(1)).alias("_docs"), F.sum("rows").alias("rows")).where(
            F.col("_docs") >= least_docs)
    found = with_first(placed, checkpointed(templates.select("template", "first_doc", "rows"))).where("doc_id > first_doc")
    if not spare_copies:
        return found.select("doc_id", "position")
    found = checkpointed(found.select("doc_id", "position", "n_tokens", "first_doc"))
    shares = found.groupBy("doc_id", "first_doc").agg(F.sum("n_tokens").alias("share"))
    main = checkpointed(shares.groupBy("doc_id").agg(F.sum("share").alias("shared"), F.max(F.struct("share", "first_doc")).alias("main")))
    # What is left of each document without recurring lines.
    left = placed.groupBy("doc_id").agg(F.sum("n_tokens").alias("whole")).join(main, "doc_id", "left").select(
        "doc_id", (F.col("whole") - F.coalesce("shared", F.lit(0))).alias("left"), "main.*")
    enough = lambda rest: F.col("share") * 100 >= rest * COPY_PERCENT
    copies = left.where(enough(F.col("left") + F.col("share"))).select("doc_id", "first_doc", "share").join(
        left.select(F.col("doc_id").alias("first_doc"), F.col("left").alias("original")), "first_doc").where(
        enough(F.col("original"))).select("doc_id", "first_doc")
    return found.join(broadcast_if_small(copies), ["doc_id", "first_doc"], "left_anti").select("doc_id", "position")


def deduplicate_lines(docs: DataFrame, least_docs: int = 2, least_tokens: int = LEAST_TOKENS, counts: bool = False,
                      spare_copies: bool = False) -> DataFrame:
    """``docs`` without the lines whose template occurs in an earlier document.

    Every row and column stays; only ``text`` changes, and a document made of
    recurring lines alone keeps an empty text. Documents without recurring
    lines keep their text unchanged, as do null texts and rows without
    ``doc_id``. Rows that repeat a document count as one document. With
    ``counts``, the columns ``n_lines`` and ``n_dropped`` are added. With
    ``spare_copies``, copies of whole documents are left to a comparison of
    whole documents: they lose only the lines that come from elsewhere.
    """
    key, positions = unused(docs, "dropped_doc"), unused(docs, "positions")
    dropped = checkpointed(recurring_lines(docs.select("doc_id", "text"), least_docs, least_tokens, spare_copies).groupBy("doc_id").agg(
        F.collect_set("position").alias(positions)).withColumnRenamed("doc_id", key))
    # While the positions are few enough to broadcast, no text is shuffled.
    joined = docs.join(broadcast_if_small(dropped), docs["doc_id"] == F.col(key), "left")
    lines = F.split("text", "\n")
    text = F.when(F.col(positions).isNull(), F.col("text")).otherwise(
        F.array_join(F.filter(lines, lambda _, i: ~F.array_contains(positions, i)), "\n"))
    columns = [text.alias(c) if c == "text" else docs[c] for c in docs.columns]
    if counts:
        columns += [F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
                    F.coalesce(F.size(positions), F.lit(0)).cast("long").alias("n_dropped")]
    return joined.select(*columns)
