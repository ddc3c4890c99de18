"""Aligning the tokens that two tokenizers make of the same texts.

Both tokenizers cut the same bytes, so a token overlaps those of the other side
that cover its first byte or begin inside it. Two as-of merges, keyed by
document, find them: each token start looks up the other side's covering token.
Where tokens of both sides end together, a group of tokens ends.

A document's links also count corpus-wide. Texts are taken in slices of a few
megabytes; a slice numbers its distinct pairs, and only those pairs travel to be
counted and back. So neither a frequent pair nor a long document is a large group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.packing import SPLIT, read_ranks
from feedmart.llm.tables import lists, map_batches, stored
from feedmart.session import ship_package

#: Characters of the texts that are aligned in one step; a longer text is a step of its own.
SLICE = 2_000_000


class Tokenizers:
    """Both tokenizers and the bytes of their tokens, made once per worker from broadcast files."""

    def __init__(self, ranks, model):
        self.ranks, self.model, self.made = ranks, model, False

    def __getstate__(self):
        return {"ranks": self.ranks, "model": self.model, "made": False}

    def make(self) -> None:
        if self.made:
            return
        self.bytes_bpe = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=self.ranks.value, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=self.model.value)
        named = [b""] * (max(self.ranks.value.values()) + 1)
        for token, rank in self.ranks.value.items():
            named[rank] = token
        self.parts = [bytes([int(x[3:5], 16)]) if self.pieces.is_byte(i) else x.replace("▁", " ").encode()
                      for i, x in enumerate(map(self.pieces.id_to_piece, range(self.pieces.get_piece_size())))]
        self.sizes = [np.array(list(map(len, x))) for x in (named, self.parts)]
        # Each id as text, followed by a comma or, at the end of its group's side, by that side's mark.
        self.labels = np.array([b"%d%s" % (i, mark) for x, end in ((named, b"|"), (self.parts, b";"))
                                for i in range(len(x)) for mark in (b",", end)], object)
        self.label_sizes = np.array(list(map(len, self.labels)))
        self.made = True

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """For both sides, the ids of all ``" " + text`` in one row and how many each text has.

        A text has none if it is empty or the second side's bytes differ from it.
        """
        self.make()
        second = self.pieces.encode(texts, num_threads=1)
        for i, text in enumerate(texts):
            if not text or b"".join([self.parts[x] for x in second[i]]) != b" " + text.encode():
                second[i] = []
        first = [self.bytes_bpe.encode_to_numpy(" " + text, allowed_special=set(), disallowed_special=()) if ids else ()
                 for text, ids in zip(texts, second)]
        ids = [np.concatenate([np.zeros(0, np.uint32), *first]).astype(np.int64), np.fromiter(chain.from_iterable(second), np.int64)]
        return ids, [np.array(list(map(len, x)), np.int64) for x in (first, second)]


@dataclass
class Overlaps:
    """Tokens of several documents side by side; ``doc`` numbers the documents, places count their bytes in one row."""

    ids: list[np.ndarray]
    doc: list[np.ndarray]
    start: list[np.ndarray]
    cover: list[np.ndarray]  #: the other side's token that covers this one's first byte
    leads: list[np.ndarray]  #: whether both sides have a token start here, which begins a group


def overlaps(ids: list[np.ndarray], counts: list[np.ndarray], sizes: list[np.ndarray]) -> Overlaps:
    """Find the covering tokens of both directions with one as-of merge each."""
    doc, start, frames = [], [], []
    for side, count, size in zip(ids, counts, sizes):
        doc.append(np.repeat(np.arange(len(count)), count))
        ends = np.cumsum(size[side])
        start.append(np.append(0, ends[:-1])[:len(ends)])
        # The document is the key's upper part. It begins with a token on both sides, so no cover comes from another one.
        frames.append(pd.DataFrame({"key": (doc[-1] << 40) + start[-1], "token": np.arange(len(ends))}, copy=False))
    cover = [pd.merge_asof(frames[i][["key"]], frames[1 - i], on="key")["token"].to_numpy(np.int64) for i in (0, 1)]
    return Overlaps(ids, doc, start, cover, [start[1 - i][cover[i]] == start[i] for i in (0, 1)])


def links(found: Overlaps) -> tuple[np.ndarray, np.ndarray]:
    """Places of all overlapping token pairs. A pair that starts together is found in both directions and kept once."""
    late = np.flatnonzero(~found.leads[1])
    return (np.concatenate([np.arange(len(found.ids[0])), found.cover[1][late]]),
            np.concatenate([found.cover[0], late]))


def group_texts(found: Overlaps, names: Tokenizers, docs: int) -> list[bytes]:
    """Each document's groups as ``a1,a2|b1;a3|b2,b3``, in order."""
    begin = [np.append(np.flatnonzero(x), len(x)) for x in found.leads]
    group = [np.cumsum(x) - 1 for x in found.leads]
    places = [np.arange(len(group[0])) + begin[1][group[0]], np.arange(len(group[1])) + begin[0][group[1] + 1]]
    code = np.zeros(len(places[0]) + len(places[1]), np.int64)
    for i in (0, 1):
        last = np.append(found.leads[i][1:], True)[:len(found.leads[i])]
        code[places[i]] = 2 * (found.ids[i] + i * len(names.sizes[0])) + last
    text = memoryview(b"".join(names.labels[code].tolist()))
    size = np.append(0, np.cumsum(names.label_sizes[code]))
    ends = size[np.cumsum(sum(np.bincount(x, minlength=docs) for x in found.doc))].tolist()
    return [text[a:max(a, b - 1)] for a, b in zip([0, *ends], ends)]


def slices(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """The texts, null as empty, in runs of at most ``SLICE`` characters, each with its first row."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        text = text.as_py() or ""
        if held and size + len(text) > SLICE:
            yield first, held
            first, held, size = i, [], 0
        held.append(text)
        size += len(text)
    yield first, held


def _tokenizers(documents: DataFrame, ranks_file: str, model_file: str) -> Tokenizers:
    spark = documents.sparkSession
    model = bytes(spark.read.format("binaryFile").load(model_file).select("content").first()[0])
    return Tokenizers(spark.sparkContext.broadcast(read_ranks(spark, ranks_file)), spark.sparkContext.broadcast(model))


def token_groups(documents: DataFrame, ranks_file: str, model_file: str) -> DataFrame:
    """``doc_id, start, end, a_ids, b_ids``: the smallest byte ranges that both tokenizers cut alike, with their ids.

    Places count the UTF-8 bytes of ``" " + text``. ``ranks_file`` holds a
    byte-level vocabulary, ``model_file`` a sentencepiece model that puts a
    space before a text. Texts that are null, empty or not given back exactly by
    the second tokenizer have no groups. Special tokens in a text are plain text.
    """
    names = _tokenizers(documents, ranks_file, model_file)

    def rows(batch: pa.RecordBatch) -> Iterator[dict]:
        for first, texts in slices(batch.column(1)):
            found = overlaps(*names.encode(texts), names.sizes)
            begin = [np.flatnonzero(x) for x in found.leads]
            if not len(begin[0]):
                continue
            doc, place = found.doc[0][begin[0]], found.start[0][begin[0]]
            end = np.append(place[1:], place[-1] + names.sizes[0][found.ids[0][begin[0][-1]:]].sum())
            before = place[np.searchsorted(doc, doc)]
            split = [np.split(found.ids[i], begin[i][1:]) for i in (0, 1)]
            yield {"doc_id": batch.column(0).take(pa.array(first + doc)), "start": pa.array(place - before),
                   "end": pa.array(end - before), "a_ids": lists(split[0], pa.int32()), "b_ids": lists(split[1], pa.int32())}

    return map_batches(documents.select(F.col("doc_id").cast("long"), "text"), rows,
                       "doc_id bigint, start bigint, end bigint, a_ids array<int>, b_ids array<int>")


def alignment_statistics(documents: DataFrame, ranks_file: str, model_file: str) -> DataFrame:
    """How each document's tokens align, and how common its pairs of overlapping tokens are.

    Gives ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``
    for every row of ``documents`` (``doc_id, text``). A pair of ids counts once
    for each row that has it linked. ``count_sum`` adds up the counts of a
    document's links; ``n_best`` says how many links have the highest count of
    all pairs with the same first id. Rows without tokens (see ``token_groups``)
    have zeros and an empty checksum. An empty table gives an empty one.
    """
    names = _tokenizers(documents, ranks_file, model_file)
    width = 1 << 20  # more than the second vocabulary has

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                found = overlaps(*names.encode(texts), names.sizes)
                docs = len(texts)
                a, b = links(found)
                doc = found.doc[0][a]
                pairs, pair_of = np.unique(found.ids[0][a] * width + found.ids[1][b], return_inverse=True)
                # Distinct pairs of each document and how often it has them.
                keys, times = np.unique(doc * len(pairs) + pair_of, return_counts=True)
                doc_of, pair_of = np.divmod(keys, max(1, len(pairs)))
                cuts = np.searchsorted(doc_of, np.arange(1, docs))
                small = np.uint16 if len(pairs) <= 1 << 16 else np.uint32
                empty = [None] * (docs - 1)
                number += 1
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).slice(first, docs),
                    "n_a": pa.array(np.bincount(found.doc[0], minlength=docs)),
                    "n_b": pa.array(np.bincount(found.doc[1], minlength=docs)),
                    "n_groups": pa.array(np.bincount(found.doc[0][found.leads[0]], minlength=docs)),
                    "n_links": pa.array(np.bincount(doc, minlength=docs)),
                    "groups_sha256": [hashlib.sha256(x).hexdigest() if len(x) else "" for x in group_texts(found, names, docs)],
                    "slice": pa.array(np.full(docs, number)),
                    "bytes_per_pair": pa.array(np.full(docs, small().itemsize, np.int32)),
                    "held": pa.array([x.tobytes() for x in np.split(pair_of.astype(small), cuts)], pa.binary()),
                    "times": pa.array([x.tobytes() for x in np.split(times.astype(np.uint32), cuts)], pa.binary()),
                    # The slice's first row carries the slice's pairs and in how many of its rows each is.
                    "pairs": pa.array([pairs, *empty], pa.list_(pa.int64())),
                    "rows": pa.array([np.bincount(pair_of, minlength=len(pairs)), *empty], pa.list_(pa.int64()))})

    ship_package(documents.sparkSession)
    measured = stored(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        measure, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, slice bigint, "
                 "bytes_per_pair int, held binary, times binary, pairs array<bigint>, rows array<bigint>"), "aligned")
    of_slice = (measured.where("pairs is not null")
                .select("slice", F.posexplode(F.arrays_zip("pairs", "rows")).alias("place", "pair"))
                .select("slice", "place", "pair.pairs", "pair.rows"))
    counts = of_slice.groupBy("pairs").agg(F.sum("rows").alias("count")).withColumn("a", F.expr(f"pairs div {width}"))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    counts = counts.join(highest, "a").select("pairs", "count", (F.col("count") == F.col("highest")).alias("best"))
    known = of_slice.join(counts, "pairs").select(F.col("slice").alias("of_slice"), "place", "count", "best")

    def add_up(docs: pa.Table, known: pa.Table) -> pa.Table:
        place = known["place"].to_numpy()
        count, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
        count[place], best[place] = known["count"].to_numpy(), known["best"].to_numpy()
        sums = []
        for width, held, times in zip(docs["bytes_per_pair"].to_pylist(), docs["held"].to_pylist(), docs["times"].to_pylist()):
            held, times = np.frombuffer(held, f"<u{width}"), np.frombuffer(times, "<u4").astype(np.int64)
            sums.append((int(best[held] @ times), int(count[held] @ times)))
        return pa.table({name: docs[name] for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")}
                        | {"n_best": pa.array([x[0] for x in sums], pa.int64()), "count_sum": pa.array([x[1] for x in sums], pa.int64()),
                           "groups_sha256": docs["groups_sha256"]})

    return (measured.drop("pairs", "rows").groupBy("slice").cogroup(known.groupBy("of_slice")).applyInArrow(
        add_up, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, "
                "groups_sha256 string"))
