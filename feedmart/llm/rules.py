"""Quality rules: a table of thresholds compiled into one projection over whole texts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.tables import WORD

#: Frequent words of English, German, French and Spanish; running text has some in any paragraph.
STOP_WORDS = ("the of and to in is that for it was on are as with be by at from or an a this which "
              "der die das und den von zu mit ist des auf für im ein eine nicht "
              "le la les de des du et un une en est que qui dans pour par sur au "
              "el los las y que en un una por con para del se al").split()

#: Measure, least and most value that a good text has; None: no bound.
THRESHOLDS = (
    ("mean_word_chars", 2.0, 15.0),
    ("symbol_share", None, 0.1),      # symbols per word
    ("stop_share", 0.03, None),       # stop words per word
    ("dup_line_share", None, 0.5),    # repeated lines per line with a word
)


def _repeat_words(windows: Column) -> Column:
    """How many words lie in a 3-word window that occurs twice or more, from the windows' fingerprints."""
    placed = F.array_sort(F.transform(windows, lambda hash, i: F.struct(hash.alias("hash"), i.alias("at"))))
    # Sorted windows equal a neighbour exactly if they occur again.
    repeated = F.transform(F.array(placed), lambda rows: F.filter(rows, lambda row, i: (
        row["hash"] == F.get(rows, i - 1)["hash"]) | F.coalesce(row["hash"] == F.get(rows, i + 1)["hash"], F.lit(False))))[0]
    starts = F.array_sort(F.transform(repeated, lambda row: row["at"]))
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
    return F.aggregate(starts, start, lambda sum, at: F.struct(
        at.alias("last"), (sum["n"] + F.least(F.lit(3), at - sum["last"])).alias("n")), lambda sum: sum["n"])


def measure(documents: DataFrame) -> DataFrame:
    """``doc_id`` and what the rules look at, for every row of ``documents`` (``doc_id``, ``text``).

    A null, empty or blank text has no words and zeros throughout. Lines end at
    line feeds, and only lines with a word count.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    return (documents.select("doc_id", text.alias("text"))
            .select("doc_id", words.alias("words"), lines.alias("lines"),
                    F.length(F.regexp_replace("text", r"[\x20\x09-\x0D]+", "")).alias("word_chars"),
                    F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).alias("n_symbols"))
            .withColumn("n_words", F.size("words"))
            .withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
            .withColumn("windows", F.when(F.col("n_words") >= 3, F.transform(
                F.slice("hashes", 1, F.greatest(F.col("n_words") - 2, F.lit(0))),
                lambda hash, i: F.xxhash64(hash, F.get("hashes", i + 1), F.get("hashes", i + 2)))))
            .select("doc_id", F.col("n_words").cast("long"), F.col("word_chars").cast("long"),
                    F.col("n_symbols").cast("long"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                    F.when(F.size(F.array_distinct("windows")) < F.size("windows"), _repeat_words(F.col("windows")))
                    .otherwise(0).cast("long").alias("n_repeat_words"),
                    F.size("lines").cast("long").alias("n_lines"),
                    F.size(F.filter("words", lambda word: word.isin(STOP_WORDS))).cast("long").alias("n_stop_words")))


def apply_rules(documents: DataFrame, thresholds=THRESHOLDS, least_words: int = 50,
                most_repeat_percent: int = 50) -> DataFrame:
    """Measures of each document with ``base_failed`` (too short, or too repetitive) and ``kept``.

    ``kept`` is true if the base check and every threshold pass. Texts without words fail.
    """
    per_word = F.greatest(F.col("n_words"), F.lit(1))
    measures = {"mean_word_chars": F.col("word_chars") / per_word, "symbol_share": F.col("n_symbols") / per_word,
                "stop_share": F.col("n_stop_words") / per_word,
                "dup_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))}
    bounds = [x for name, least, most in thresholds for x in (
        [measures[name] >= least] if least is not None else []) + ([measures[name] <= most] if most is not None else [])]
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeat_percent * F.col("n_words"))
    return measure(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        reduce(Column.__and__, bounds, ~failed).alias("kept"), *[x.alias(k) for k, x in measures.items()])
