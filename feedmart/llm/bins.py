"""Packing documents into few sequences, in one pass over them.

Every task packs its own documents online by best fit: a document's piece goes
into the open sequence with the least free space that still holds it. A fixed
number of sequences stay open, as bits keyed by free space, so the tightest
fit is a matter of shifting a bit set. If a new one is needed and none may be
opened, the fullest is closed. Pieces are placed a few million ids at a time, large
ones first, and handed on at once: nothing is shuffled or read again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.packing import Encoder, read_added, read_ranks
from feedmart.llm.tables import lists
from feedmart.session import ship_package

#: Sequences that a task keeps open.
OPEN = 8192
#: Ids that are placed in one batch.
BATCH = 4_000_000


class OpenSequences:
    """At most ``most`` open sequences of ``length`` ids, found by their free space."""

    def __init__(self, length: int, most: int, first: int = 0):
        self.length, self.most, self.next = length, most, first
        self.free = 0  #: bit f is set if a sequence has f ids of free space
        self.of: list[list[int]] = [[] for _ in range(length + 1)]
        self.count = 0

    def take(self, space: int) -> int:
        """Remove and return one of the open sequences with ``space`` free."""
        number = self.of[space].pop()
        if not self.of[space]:
            self.free ^= 1 << space
        self.count -= 1
        return number

    def place(self, size: int) -> tuple[int, int]:
        """The sequence that a piece of ``size`` ids goes into, and its offset there."""
        fitting = self.free >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            number = self.take(space)
        else:
            if self.count == self.most:
                self.take((self.free & -self.free).bit_length() - 1)
            space, number = self.length, self.next
            self.next += 1
        left = space - size
        if left:
            self.of[left].append(number)
            self.free |= 1 << left
            self.count += 1
        return number, self.length - space


def pack_best_fit(documents: DataFrame, ranks_file: str, length: int = 1024, end: int = 2, most_open: int = OPEN) -> DataFrame:
    """``doc_id, piece, start, length, sequence_id, offset, ids`` for every piece of ``documents`` (``doc_id, text``).

    A document is its text's ids and ``end``; a null or empty text is ``end``
    alone. One of more than ``length`` ids is cut into pieces of ``length``, of
    which the first may be shorter. Repeated rows are packed like other rows; an empty
    table gives no piece. Sequences hold pieces of one task only, so few large
    tasks waste less than many small ones.
    The tokenizer's JSON file lies beside ``ranks_file`` (``.tiktoken``) and names the added tokens.
    """
    spark = documents.sparkSession
    encoder = Encoder(spark.sparkContext.broadcast(read_ranks(spark, ranks_file)),
                      read_added(spark, ranks_file.removesuffix(".tiktoken") + ".json"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_ones = OpenSequences(length, most_open, TaskContext.get().partitionId() << 40)
        rows: list[tuple] = []
        ids: list[np.ndarray] = []
        held = 0

        def placed() -> pa.RecordBatch:
            doc, piece, start = zip(*rows)
            size = np.array(list(map(len, ids)))
            places = np.zeros((2, len(ids)), np.int64)
            for i in np.argsort(-size, kind="stable").tolist():
                places[:, i] = open_ones.place(int(size[i]))
            return pa.RecordBatch.from_pydict({
                "doc_id": pa.array(doc, pa.int64()), "piece": pa.array(piece, pa.int32()), "start": pa.array(start, pa.int64()),
                "length": pa.array(size), "sequence_id": pa.array(places[0]), "offset": pa.array(places[1]),
                "ids": lists(ids, pa.int32())})

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                row = np.append(encoder.ids(text.as_py()), end)
                cuts = [0, *range(len(row) % length or length, len(row) + 1, length)]
                rows += [(doc, i, a) for i, a in enumerate(cuts[:-1])]
                ids += [row[a:b] for a, b in zip(cuts, cuts[1:])]
                held += len(row)
                if held > BATCH:
                    yield placed()
                    rows, ids, held = [], [], 0
        if rows:
            yield placed()

    ship_package(spark)
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, piece int, start bigint, length bigint, sequence_id bigint, offset bigint, ids array<int>")
