"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, read again from the
start when it runs out. A document finishes at the virtual time at which its
source, served at the speed of its target, has sent all words up to and
including it. Documents are served by finishing time until the total is spent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.ordering import running_total
from feedmart.llm.tables import WORD, stored


def word_count(text: str = "text") -> Column:
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, repeats: int) -> DataFrame:
    """``source, source_size, target`` from ``source, size`` rows.

    Sources in code point order, null last, take ``weights`` in turn. Together
    they get ``share`` times all words. No target exceeds ``repeats`` times its
    source; what is left over is shared out again by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = running_total(totals, [F.col("source").asc_nulls_last()], F.lit(1), "sources")
    turn = F.col("before") % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    sources = stored(ranked.select("source", "source_size", weight.alias("weight"),
                                   (F.col("source_size") * repeats).cast("double").alias("most")), "sources")
    budget = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    level, full = 0.0, F.col("most") <= 0
    while True:
        # The level at which the sources that are not yet full use up what the full ones leave.
        held, open_weight = sources.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        if not open_weight:
            break
        raised = (budget - (held or 0)) / open_weight
        if raised <= level:
            break
        level, full = raised, F.col("most") <= F.col("weight") * raised
    target = F.least(F.col("most"), F.col("weight") * level)
    return sources.select("source", "source_size", target.alias("target"))


def mixing_cuts(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                repeats: int = 2) -> DataFrame:
    """What the mix takes of each source: ``source, source_size, target, cuts``.

    ``sizes`` has ``source``, ``size`` and the shuffled place ``ticket``. Entry k
    of ``cuts`` is the last ticket taken in the source's k-th reading, or null.
    """
    targets = stored(source_targets(sizes, weights, share, repeats), "targets")
    budget = targets.agg(F.sum("target")).first()[0] or 0
    # Documents of a source follow each other in one global order, so a large source is many ranges.
    queue = running_total(sizes.where("size > 0"), [F.col("source").asc_nulls_last(), "ticket"], "size", "queues")
    heads = queue.groupBy("source").agg(F.min("before").alias("head"))
    timed = (queue.join(heads, queue["source"].eqNullSafe(heads["source"])).drop(heads["source"])
             .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
             .withColumn("reading", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
             .select("source", "ticket", "size", "reading",
                     ((F.col("before") - F.col("head") + F.col("size") + F.col("reading") * F.col("source_size"))
                      / F.col("target")).alias("finish")))
    served = running_total(timed, ["finish", "ticket", "reading"], "size", "served")
    cuts = (served.where(F.col("before") + F.col("size") <= budget).groupBy("source", "reading")
            .agg(F.max("ticket").alias("cut")).groupBy("source").agg(F.map_from_entries(
                F.collect_list(F.struct("reading", "cut"))).alias("taken")))
    return stored(targets.join(cuts.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left")
                  .select("source", "source_size", "target", F.transform(
                      F.sequence(F.lit(0), F.lit(repeats - 1)), lambda k: F.try_element_at("taken", k)).alias("cuts")),
                  "cuts")


def ticket(seed: int = 1) -> Column:
    """A document's place in the shuffle of its source; it depends on its id alone."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"))


def readings(place: str | Column, cuts: str | Column = "cuts") -> Column:
    """How many times the mix takes the document at ``place``."""
    place = F.col(place) if isinstance(place, str) else place
    return F.aggregate(F.col(cuts) if isinstance(cuts, str) else cuts, F.lit(0),
                       lambda n, cut: n + F.when(place <= cut, 1).otherwise(0))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                repeats: int = 2) -> DataFrame:
    """``documents`` as mixed: each row as often as the mix takes it, 0 to ``repeats`` times, columns unchanged.

    Sizes are words. Texts that are null or without words have size 0 and
    follow their source's cuts; a source of such texts alone stays as it is.
    Rows with the same doc_id are taken alike. An empty table gives an empty one.
    """
    row = documents.select(F.struct("*").alias("row"))
    columns = {"source": F.col("row.source"), "ticket": F.xxhash64(F.lit(1), F.col("row.doc_id"))}
    sizes = stored(documents.select("source", ticket().alias("ticket"), word_count().alias("size")), "sizes")
    cuts = mixing_cuts(sizes, weights, share, repeats).select(F.col("source").alias("of"), "source_size", "cuts")
    taken = F.when(F.col("source_size") > 0, readings("ticket")).otherwise(1)
    return (row.withColumns(columns).join(cuts, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("times", taken).where("times > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("time")).select("row.*"))
