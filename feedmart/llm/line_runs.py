"""Removing repeated runs of lines with a suffix array over line ids.

Every document is a sequence of line ids. Prefix doubling ranks the suffixes of
all documents by their first 1, 2, 4, ... lines; each turn joins the ranks of
neighbouring halves and numbers the distinct pairs. Suffixes that are unique drop
out, so turns get smaller and end with the longest repeat.

Suffixes of one rank form an interval with a common prefix. From the widest
intervals down, each is divided by the ranks of the lines that follow its prefix:
8 common lines, then 8 + 4, 8 + 4 + 2 and so on. So every suffix ends up with
the length of the longest prefix that any earlier one shares, whichever that is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.llm.ordering import running_total
from feedmart.llm.tables import WORD, discard, free_shuffles, stored

#: A document is told apart by its id and its text; a row that repeats both is the same document.
DOC = ["doc_id", "text_id"]


def _text_id() -> Column:
    return F.xxhash64("text")


def _ranked(suffixes: DataFrame) -> DataFrame:
    """Rank suffixes by ``left, right``; those whose pair occurs once are dropped."""
    classes = (suffixes.groupBy("left", "right")
               .agg(F.count("*").alias("n"), F.min(F.struct(*DOC, "line")).alias("first")).where("n > 1"))
    ranks = running_total(classes, ["left", "right"], "n", "line-ranks").select(
        "left", "right", "first", F.col("before").alias("rank"))
    ranked = stored(suffixes.join(ranks, ["left", "right"]).select(*DOC, "line", "rank", "first"), "line-suffixes")
    discard(ranks)
    return ranked


def _grown(classes: DataFrame, level: DataFrame, half: int) -> DataFrame:
    """Divide classes of suffixes that agree on ``length`` lines by the ``half`` lines that follow.

    Suffixes that agree on these too form a class of their own. The first of them
    also stays behind: it stands for all of them where others agree on fewer lines.
    """
    place = F.struct(*DOC, "line")
    following = level.select(*DOC, F.col("line").alias("next"), "rank")
    ranked = classes.withColumn("next", F.col("line") + F.col("length")).join(following, [*DOC, "next"], "left").drop("next", "later")
    parts = (ranked.where("rank is not null").groupBy("class", "rank")
             .agg(F.count("*").alias("n"), F.min(place).alias("earliest")).where("n > 1").drop("n"))
    later = F.col("earliest") < place
    stays = F.struct("length", "class", F.lit(False).alias("later"))
    grows = F.struct((F.col("length") + half).alias("length"), F.xxhash64("class", "rank", F.lit(half)).alias("class"), later.alias("later"))
    return (ranked.join(parts, ["class", "rank"], "left")
            .select(*DOC, "line", F.explode(F.when(F.col("earliest").isNull(), F.array(stays)).when(later, F.array(grows))
                                            .otherwise(F.array(stays, grows))).alias("it"))
            .select(*DOC, "line", "it.*"))


def repeated_runs(documents: DataFrame) -> DataFrame:
    """Runs of lines that an earlier document, or an earlier part of the same one, has too.

    ``doc_id, text_id, runs``: each run is (``line``, ``length``), counted from 0;
    runs that lie within another are left out. Earlier means a smaller doc_id,
    then a smaller line number.
    """
    lines = (documents.where("doc_id is not null and text is not null")
             .select(F.col("doc_id").cast("long").alias("doc_id"), _text_id().alias("text_id"),
                     F.posexplode(F.split("text", "\n")).alias("line", "words"))
             .select(*DOC, "line", F.xxhash64("words").alias("left"), F.length("words").cast("long").alias("right"))
             .distinct())
    levels = [_ranked(lines)]
    while not levels[-1].isEmpty():
        half, last = 1 << (len(levels) - 1), levels[-1]
        following = last.select(*DOC, (F.col("line") - half).alias("line"), F.col("rank").alias("right"))
        levels.append(_ranked(last.select(*DOC, "line", F.col("rank").alias("left")).join(following, [*DOC, "line"])))
        # Each turn leaves broadcast tables and plans behind, which would add up in the driver's memory.
        free_shuffles(documents.sparkSession)
    top = len(levels) - 1
    place = F.struct(*DOC, "line")
    # Copies found per level: the run's place, its length, and the class of all suffixes that begin with the same lines.
    open_classes, found = None, []
    for k in range(top - 1, -1, -1):
        half, level = 1 << k, levels[k]
        # Suffixes with an earlier copy of twice the lines are past this level already.
        past = levels[k + 1].where(F.col("first") < place).select(*DOC, "line")
        here = level.join(past, [*DOC, "line"], "left_anti")
        short = here.where(F.col("first") < place).select("rank").distinct()
        entered = here.join(short, "rank").select(
            *DOC, "line", F.lit(half).alias("length"), F.xxhash64(F.lit(k), "rank").alias("class"), (F.col("first") < place).alias("later"))
        if open_classes is not None:
            entered = entered.unionByName(_grown(open_classes, level, half))
        open_classes = stored(entered, "line-classes")
        found.append(open_classes)
        free_shuffles(documents.sparkSession)
    if not found:
        found = [levels[0].select(*DOC, "line", F.lit(1).alias("length"), F.lit(False).alias("later"))]
    runs = reduce(DataFrame.unionByName, [x.where("later").select(*DOC, "line", "length") for x in found]).groupBy(*DOC, "line").agg(
        F.max("length").alias("length"))
    before = Window.partitionBy(*DOC).orderBy("line")
    reach = F.col("line") + F.col("length")
    maximal = stored(runs.withColumn("reached", F.lag(reach).over(before))
                   .where(F.col("reached").isNull() | (F.col("reached") < reach))
                   .groupBy(*DOC).agg(F.collect_list(F.struct("line", "length")).alias("runs")), "line-runs")
    discard(*levels, *(found if top else []))
    return maximal


def without_repeated_lines(documents: DataFrame, least_words: int = 10) -> DataFrame:
    """``row`` (the document's columns), its ``kept`` text and how many lines went (``n_removed``).

    Later copies of runs with at least ``least_words`` words are deleted; the
    first copy stays. Null and empty texts, and rows without a doc_id, stay as they are.
    """
    runs = repeated_runs(documents).toDF("of_doc", "of_text", "runs")
    lines = F.split("row.text", "\n")
    heavy = F.filter("runs", lambda run: F.regexp_count(F.array_join(F.slice(
        lines, run["line"] + 1, run["length"]), "\n"), F.lit(WORD)) >= least_words)
    kept = F.filter(lines, lambda line, i: ~F.exists(
        "heavy", lambda run: (i >= run["line"]) & (i < run["line"] + run["length"])))
    return (documents.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("my_doc"),
                             _text_id().alias("my_text"))
            .join(runs, (F.col("my_doc") == F.col("of_doc")) & (F.col("my_text") == F.col("of_text")), "left")
            .withColumn("heavy", F.when(F.col("runs").isNotNull(), heavy))
            .withColumn("left", F.when(F.size("heavy") > 0, kept))
            .select("row", F.when(F.col("left").isNull(), F.col("row.text")).otherwise(F.array_join("left", "\n")).alias("kept"),
                    F.coalesce(F.size(lines) - F.size("left"), F.lit(0)).cast("long").alias("n_removed")))


def remove_repeated_lines(documents: DataFrame, least_words: int = 10) -> DataFrame:
    """``documents`` with later copies of repeated line runs deleted, columns unchanged.

    A document that loses all its words is dropped: every line of it is kept elsewhere.
    """
    # A list of one or no row instead of a filter, which would be evaluated before the lines and count every run's words again.
    stays = (F.col("n_removed") == 0) | F.col("kept").rlike(WORD)
    whole = without_repeated_lines(documents, least_words).select(F.explode(F.when(stays, F.array(F.struct("row", "kept")))).alias("it"))
    return whole.select(*[(F.col("it.kept") if c == "text" else F.col("it.row").getField(c)).alias(c) for c in documents.columns])
