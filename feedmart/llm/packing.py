"""Packing documents into training sequences that all hold the same mixture of sources.

Each source is a queue of tokens. Deficit round-robin gives every queue, in
every sequence, the tokens that its share of the corpus earns; what does not
come out even is owed and paid in later sequences. With fixed shares the number
of tokens that queue q has sent after a sequences is
``floor(a * C[q + 1] / W) - floor(a * C[q] / W)``, where C are cumulative queue
sizes and W is the number of sequences. So every task can place its own
documents, and debts carry over between sequences and tasks. Only the last
queue runs short, by less than one sequence in all.

Sources with less than one token a sequence share one queue, which keeps the
number of queues at or below the sequence length.
"""

from __future__ import annotations

import base64
import json
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.ordering import running_total
from feedmart.llm.tables import lists, map_batches, stored
from feedmart.session import ship_package

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Rows of a join's small side up to which it is sent to all executors (some 50 bytes each).
SENT_ROWS = 200_000


def read_ranks(spark, path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file (base64 token and id on each line)."""
    return {base64.b64decode(token): int(rank) for token, rank in
            (line["value"].split() for line in spark.read.text(path).toLocalIterator() if line["value"])}


def read_added(spark, path: str) -> dict[str, int]:
    """Tokens that a tokenizer file (JSON) adds to its vocabulary, and their ids. Texts may hold them."""
    return {x["content"]: x["id"] for x in json.loads(spark.read.text(path, wholetext=True).first()["value"])["added_tokens"]}


class Encoder:
    """Byte-pair encoder that is built once per worker from the broadcast ranks and the added tokens."""

    def __init__(self, ranks, added: dict[str, int] | None = None):
        self.ranks, self.added = ranks, added or {}
        self.made = None

    def __getstate__(self):
        return {"ranks": self.ranks, "added": self.added, "made": None}

    def ids(self, text: str | None) -> np.ndarray:
        if self.made is None:
            self.made = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=self.ranks.value, special_tokens=self.added)
        return self.made.encode_to_numpy(text or "", allowed_special="all", disallowed_special=())


def tokenised(documents: DataFrame, encoder: Encoder, end: int) -> DataFrame:
    """Ids of each document and its place among its task's tokens of the same source; written once."""

    def run(batches):
        sent: dict = defaultdict(int)
        task = TaskContext.get().partitionId()
        for batch in batches:
            starts, ids = [], []
            for source, text in zip(batch.column(1).to_pylist(), batch.column(2)):
                row = np.append(encoder.ids(text.as_py()), end).astype("<u4")
                starts.append(sent[source])
                sent[source] += len(row)
                ids.append(row)
            small = np.uint16 if all(x.max() < 1 << 16 for x in ids) else np.uint32
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "source": batch.column(1), "task": pa.array([task] * len(ids), pa.int32()),
                "start": pa.array(starts, pa.int64()), "n": pa.array([len(x) for x in ids], pa.int64()),
                "bytes_per_id": pa.array([small().itemsize] * len(ids), pa.int32()),
                "ids": pa.array([x.astype(small).tobytes() for x in ids], pa.binary())})

    ship_package(documents.sparkSession)
    return stored(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "source", "text").mapInArrow(
        run, "doc_id bigint, source string, task int, start bigint, n bigint, bytes_per_id int, ids binary"), "tokens")


def pack(documents: DataFrame, ranks_file: str, length: int = 2048, end: int = 1, with_ids: bool = True) -> DataFrame:
    """Pieces of documents (``doc_id, source, text``) and where they lie in the sequences.

    Gives ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``
    and, if ``with_ids``, the piece's token ``ids``. A document is its text's ids
    and ``end``; a null or empty text is ``end`` alone. Sequences hold at most
    ``length`` ids. Repeated rows are packed like other rows. An empty table gives no piece.
    The tokenizer's JSON file lies beside ``ranks_file`` (``.tiktoken``) and names the added tokens.
    """
    spark = documents.sparkSession
    encoder = Encoder(spark.sparkContext.broadcast(read_ranks(spark, ranks_file)),
                      read_added(spark, ranks_file.removesuffix(".tiktoken") + ".json"))
    tokens = tokenised(documents, encoder, end)
    parts = tokens.groupBy("task", "source").agg(F.sum("n").alias("n"))
    total = tokens.agg(F.sum("n")).first()[0] or 0
    sequences = max(1, -(-total // length))
    # At most ``length`` sources can have one token a sequence or more.
    large = (parts.groupBy("source").agg(F.sum("n").alias("size")).where(F.col("size") >= sequences)
             .orderBy(F.desc("size"), "source").collect())
    rest = total - sum(x["size"] for x in large)
    pooled = rest < sequences and len(large) > 0
    # Queue 0 holds the small sources, joined by the largest one if they are too few for a queue.
    own = large[1:] if pooled else large
    queues = spark.createDataFrame([(x["source"], i + 1) for i, x in enumerate(own)], "of string, queue int")
    edges = np.cumsum([0, total - sum(x["size"] for x in own), *(x["size"] for x in own)])
    edges[-1] = sequences * length  # the last queue ends in padding
    exact = edges.astype(object if total >= 1 << 36 else np.int64)

    placed = (parts.join(F.broadcast(queues), F.col("source").eqNullSafe(F.col("of")), "left")
              .select("task", "source", "n", F.coalesce("queue", F.lit(0)).alias("queue")))
    starts = stored(running_total(placed, ["queue", "task", F.col("source").asc_nulls_last()], "n", "queue-parts")
                    .select(F.col("task").alias("of_task"), F.col("source").alias("of"), "queue", "before"), "queue-starts")
    starts = F.broadcast(starts) if starts.count() <= SENT_ROWS else starts
    rows = tokens.join(starts, (F.col("task") == F.col("of_task")) & F.col("source").eqNullSafe(F.col("of")))

    def pieces(batch: pa.RecordBatch) -> dict:
        ids_of, numbers, ids = [], [], []
        for doc, queue, first, n, width, held in zip(*(batch.column(i).to_pylist() for i in range(6))):
            row = np.frombuffer(held, f"<u{width}").astype("<u4")
            low, high = exact[queue], exact[queue + 1]
            first -= int(low)
            turns = np.arange(max(0, first * sequences // int(high - low) - 2),
                              min(sequences, (first + n) * sequences // int(high - low) + 2) + 1).astype(exact.dtype)
            before = turns * low // sequences
            sent = turns * high // sequences - before
            begin = np.maximum(sent[:-1], first)
            size = np.minimum(sent[1:], first + n) - begin
            some = size > 0
            begin, size = (begin[some] - first).astype(np.int64), size[some].astype(np.int64)
            offset = (before[1:] - before[:-1] + np.maximum(first - sent[:-1], 0))[some].astype(np.int64)
            cuts = [row[a:a + k] for a, k in zip(begin.tolist(), size.tolist())]
            ids_of += [doc] * len(cuts)
            numbers.append(np.stack([begin, size, [zlib.crc32(x) for x in cuts], np.full(len(cuts), n),
                                     turns[:-1][some].astype(np.int64), offset]))
            ids += cuts if with_ids else []
        table = np.concatenate(numbers, 1).astype(np.int64)
        out = {"doc_id": pa.array(ids_of, pa.int64())}
        out |= {k: pa.array(v) for k, v in zip(
            ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"), table)}
        return out | ({"ids": lists(ids, pa.int32())} if with_ids else {})

    kinds = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, "
             "offset bigint") + ", ids array<int>" * with_ids
    placed = rows.select("doc_id", "queue", (F.col("before") + F.col("start")).alias("first"), "n", "bytes_per_id", "ids")
    return map_batches(placed, pieces, kinds)
