"""Scoring texts with a word count model and with the attention model."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm import attention
from feedmart.llm.packing import Encoder, read_ranks
from feedmart.llm.tables import added_up, counted, lists, map_batches, stored
from feedmart.llm.words import _LOWER, text_slices, word_hashes, word_spans
from feedmart.session import ship_package

#: Turns in which all tasks learn side by side before their weights are averaged. Each takes its share of all windows.
TURNS = 4
#: Counts of up to so many words are sent to all tasks.
FREQUENT = 1 << 19


def subwords(encoder: Encoder, opens: np.ndarray, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Subword ids of ``words``, each read after a space, and how many each word has.

    ``opens`` marks the ids that begin with a space. If no other id holds one, they show where words begin.
    """
    ids = encoder.ids(b" ".join([b"", *words]).decode()).astype(np.int32)
    first = np.flatnonzero(opens[ids])
    if len(first) == len(words):
        return ids, np.diff(np.append(first, len(ids)))
    rows = [encoder.ids(" " + x.decode()).astype(np.int32) for x in words]
    return np.concatenate(rows), np.array([len(x) for x in rows])


def spelled(row: dict, end: int, learning: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Subword ids of a slice's texts, each text closed by ``end``, and their bounds; only texts to learn from if asked."""
    words, bounds = np.frombuffer(row["words"], np.int32), np.array(row["bounds"])
    if learning:
        keep = ~np.array(row["held_out"], bool)
        words = words[np.repeat(keep, np.diff(bounds))]
        bounds = np.append(0, np.cumsum(np.diff(bounds)[keep]))
    sizes = np.append(np.frombuffer(row["sizes"], np.int32), 1)
    pieces = np.append(np.frombuffer(row["pieces"], np.int32), end)
    words = np.insert(words, bounds[1:], len(sizes) - 1)
    lengths = sizes[words]
    after = np.append(0, np.cumsum(lengths))
    ids = pieces[np.arange(after[-1]) + np.repeat((np.cumsum(sizes) - sizes)[words] - after[:-1], lengths)]
    return ids, after[bounds + np.arange(len(bounds))]


def frequent_words(totals: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys and counts of the most frequent words, ``FREQUENT`` at most, and one closing entry that is no word's."""
    digits = F.length(F.bin("n"))
    room, least = FREQUENT, 99
    for length, n in sorted(map(tuple, totals.groupBy(digits).count().collect()), reverse=True):
        room -= n
        if room < 0:
            break
        least = length
    found = totals.where(digits >= least).toArrow()
    keys, counts = found["key"].to_numpy(), found["n"].to_numpy()
    order = np.argsort(keys)
    return np.append(keys[order], np.iinfo(np.int64).max), np.append(counts[order], 0)


def score_documents(documents: DataFrame, held_out: Column, ranks_file: str, extra: float = 0.1) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for each row of ``documents``.

    Tokens are the words of the text, A-Z lower-cased, and one end. Both models
    learn from rows that are not ``held_out``. ``base_score`` sums the log10
    shares of the tokens, each count raised by ``extra``; ``score`` is the log10
    probability that the attention model gives to the text's subwords, each read and
    predicted by weights of its own; it starts from counts of neighbouring subwords. A null,
    empty or blank text is the end alone. Repeated rows count and are scored like others.
    """
    spark = documents.sparkSession
    ship_package(spark)
    ranks = read_ranks(spark, ranks_file)
    size, end = max(ranks.values()) + 2, max(ranks.values()) + 1
    opens = np.zeros(size, bool)
    opens[[n for x, n in ranks.items() if x.startswith(b" ")]] = True
    encoder = Encoder(spark.sparkContext.broadcast(ranks))
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), "text")

    def sliced(batch: pa.RecordBatch) -> Iterator[dict]:
        for first, data, cuts in text_slices(batch.column(2)):
            starts, ends, rows = word_spans(data, cuts)
            keys, at, name = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
            lower = _LOWER[data].tobytes()
            pieces, sizes = subwords(encoder, opens, [lower[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())])
            part = batch.slice(first, len(rows) - 1)
            held = np.array(part.column(1).to_pylist(), bool)
            learned = np.bincount(name[~np.repeat(held, np.diff(rows))], minlength=len(keys))
            # Sent slice by slice, so that no task holds those of a whole batch.
            yield {"doc_id": pa.array([part.column(0).to_pylist()], pa.list_(pa.int64())), "held_out": lists([held], pa.bool_()),
                   "bounds": lists([rows], pa.int32()), "words": [name.astype(np.int32).tobytes()],
                   "keys": lists([keys.view(np.int64)], pa.int64()), "learned": lists([learned], pa.int32()),
                   "pieces": [pieces.tobytes()], "sizes": [sizes.astype(np.int32).tobytes()]}

    # One row per slice of texts. Each distinct word of it is split into subwords, and meets the counts of other slices, once.
    slices = stored(map_batches(documents, sliced, "doc_id array<bigint>, held_out array<boolean>, bounds array<int>, "
                                "words binary, keys array<bigint>, learned array<int>, pieces binary, sizes binary")
                    .withColumn("slice", F.monotonically_increasing_id()), "text-slices")
    texts = slices.select("held_out", "bounds", "words", "pieces", "sizes")
    ends = documents.where("not held_out").count()

    def learned_ids(batch: pa.RecordBatch):
        for row in batch.to_pylist():
            sizes = np.frombuffer(row["sizes"], np.int32)
            yield np.repeat(np.frombuffer(row["pieces"], np.int32), np.repeat(row["learned"], sizes).astype(np.int64))

    counts = counted(slices.select("pieces", "sizes", "learned"), learned_ids, size)
    counts[end] += ends
    number = attention.numbered(counts)
    closing = number[end]

    def pairs(batch: pa.RecordBatch):
        for row in batch.to_pylist():
            ids, bounds = spelled(row, end, learning=True)
            ids = number[ids]
            yield attention.slots_of(attention.before_each(ids, bounds, closing)) * attention.SLOTS + attention.slots_of(ids)

    follows = counted(texts, pairs, attention.SLOTS ** 2).reshape(attention.SLOTS, -1)
    tree = spark.sparkContext.broadcast(attention.tree_of(np.sort(counts)[::-1], follows))

    lessons = texts.where(F.exists("held_out", lambda x: ~x))
    model = spark.sparkContext.broadcast(attention.new_model(size))
    for turn in range(TURNS):

        def learn(batches: Iterator[pa.RecordBatch], turn=turn, model=model) -> Iterator[np.ndarray]:
            mine = {k: v.copy() for k, v in model.value.items()}
            uses = {k: np.zeros((len(v), 1), np.float32) for k, v in mine.items()}
            for batch in batches:
                for i in range(batch.num_rows):
                    ids, bounds = spelled(batch.slice(i, 1).to_pylist()[0], end, learning=True)
                    rows = attention.lessons(number[ids], bounds, closing, turn, TURNS)
                    attention.train(mine, tree.value, rows, uses, rate=0.01 / (1 + turn))
            for k, v in mine.items():
                v -= model.value[k]
                v *= uses[k]
            yield np.concatenate([x.ravel() for k, v in mine.items() for x in (v, uses[k])])

        # Each row of weights moves by the mean over the tasks that have used it, so rare subwords learn as fast as others.
        old, shapes = model.value, [x for v in model.value.values() for x in (v.shape, (len(v), 1))]
        ends_at = np.cumsum([a * b for a, b in shapes])
        moves = [x.reshape(shape) for x, shape in zip(np.split(added_up(lessons, learn, np.zeros(ends_at[-1], np.float32)), ends_at[:-1]), shapes)]
        model.unpersist()
        model = spark.sparkContext.broadcast({
            k: (v + move / np.maximum(n, 1)).astype(np.float32) for (k, v), move, n in zip(old.items(), moves[::2], moves[1::2])})

    words = slices.select(F.explode(F.arrays_zip("keys", "learned")).alias("word")).where("word.learned > 0")
    totals = stored(words.groupBy(F.col("word.keys").alias("key")).agg(F.sum("word.learned").alias("n")), "word-counts")
    distinct, tokens = totals.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    distinct, tokens = distinct + (ends > 0), tokens + ends
    floor = float(np.log10(tokens + extra * (distinct + 1)))
    frequent = spark.sparkContext.broadcast(frequent_words(totals))

    def scored(batch: pa.RecordBatch) -> Iterator[dict]:
        known, times = frequent.value
        for i in range(batch.num_rows):
            part = batch.slice(i, 1)
            row = part.drop_columns(["keys"]).to_pylist()[0]
            ids, starts = spelled(row, end)
            logs = attention.score(model.value, tree.value, number[ids], starts, closing)
            keys, name = part.column("keys").flatten().to_numpy(), np.frombuffer(row["words"], np.int32)
            at = np.searchsorted(known, keys)
            found = known[at] == keys
            base = np.append(0, np.cumsum(np.log10(np.where(found, times[at], 0) + extra)[name]))
            seen, bounds = np.append(0, np.cumsum(found[name])), np.array(row["bounds"])
            other = np.flatnonzero(~found[name])
            n = np.diff(bounds) + 1
            yield {"slice": part.column("slice"), "doc_id": part.column("doc_id"), "held_out": part.column("held_out"),
                   "n_tokens": lists([n], pa.int64()), "n_known": lists([np.diff(seen[bounds]) + (ends > 0)], pa.int64()),
                   "base_score": lists([np.diff(base[bounds]) + np.log10(ends + extra) - n * floor], pa.float64()),
                   "score": lists([np.add.reduceat(logs, starts[:-1]) / np.log(10)], pa.float64()),
                   "key": lists([keys[name[other]]], pa.int64()),
                   "at": lists([np.searchsorted(bounds, other, "right") - 1], pa.int32())}

    # Frequent words are looked up on the spot. Only the others, counted as unseen at first, are joined.
    columns = ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"]
    rated = stored(map_batches(slices.drop("learned"), scored, "slice bigint, doc_id array<bigint>, held_out array<boolean>, "
                               "n_tokens array<bigint>, n_known array<bigint>, base_score array<double>, score array<double>, "
                               "key array<bigint>, at array<int>"), "rated-slices")
    more = (rated.select("slice", F.explode(F.arrays_zip("key", "at")).alias("word"))
            .select("slice", "word.at", "word.key").join(totals, "key").groupBy("slice", "at")
            .agg(F.count("*").alias("found"), F.sum(F.log10((F.col("n") + extra) / extra)).alias("gain")))
    return (rated.select("slice", F.posexplode(F.arrays_zip(*columns)).alias("at", "text")).join(more, ["slice", "at"], "left")
            .select("text.doc_id", "text.held_out", "text.n_tokens",
                    (F.col("text.n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
                    F.lit(tokens).cast("long").alias("train_tokens"),
                    (F.col("text.base_score") + F.coalesce("gain", F.lit(0.0))).alias("base_score"), "text.score"))
