"""Corpus jobs of one tables folder, each over whole tables with the settings used in production."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm import (
    alignment, bins, clusters, language, line_runs, mixing, neighbours, packing, passages, quality, rules, similar, warc)
from feedmart.llm.tables import map_batches, read_table

#: Score from which a document counts as good.
GOOD = 0.7


def held_out(parts: int, part: int):
    """Whether a document is kept from learning: the checksum of its id, by remainder."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def ranks_file() -> str:
    """The token ranks in the tokenizer folder that the environment names."""
    return _tokenizer_file("byte_bpe_50k.tiktoken")


def _tokenizer_file(name: str) -> str:
    return "file://" + os.path.join(os.path.abspath(os.environ["TOKENIZER_DIR"]), name)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the size of its shingle set and its group of near copies."""
    return similar.near_duplicates(read_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    sizes = read_table(spark, folder, "documents").select(
        "doc_id", "source", mixing.ticket().alias("ticket"), mixing.word_count().alias("size"))
    cuts = mixing.mixing_cuts(sizes).withColumnRenamed("source", "of")
    return (sizes.join(cuts, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * mixing.readings("ticket")).cast("long").alias("taken"), "source"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones that are not held out."""
    documents = read_table(spark, folder, "documents")
    chain = quality.learn_quality(documents, read_table(spark, folder, "labels").where(~held_out(4, 2)))
    scored = documents.select("doc_id", held_out(4, 2).alias("held_out"), quality.quality_score(F.col("text"), chain).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the line runs that an earlier document has."""
    return (line_runs.without_repeated_lines(read_table(spark, folder, "documents"))
            .select("row.doc_id", "n_removed", F.col("kept").alias("text")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    return packing.pack(read_table(spark, folder, "documents"), ranks_file(), with_ids=False)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measures and whether the quality rules keep it."""
    return rules.apply_rules(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it comes back from a web archive written of all pages."""
    return warc.archive_pages(read_table(spark, folder, "pages")).drop("payload")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one."""
    return passages.shared_passages(read_table(spark, folder, "documents"))


def text_probability(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every document under a word count model and the attention model."""
    return language.score_documents(read_table(spark, folder, "documents"), held_out(10, 0), ranks_file())


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary align in every document."""
    return alignment.alignment_statistics(read_table(spark, folder, "documents"), ranks_file(), _tokenizer_file("piece_bpe_32k.model"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's cluster among 40, with the clusters' inertia."""
    return clusters.cluster_report(read_table(spark, folder, "embeddings"))


def best_fit_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in as few sequences of 1024 tokens as best fit needs."""
    pieces = bins.pack_best_fit(read_table(spark, folder, "documents"), ranks_file())
    columns = pieces.columns[:-1]

    def checked(batch: pa.RecordBatch) -> dict:
        ids = batch.column(len(columns))
        ends = ids.offsets.to_numpy()
        values = ids.values.to_numpy().astype("<u4")
        sums = np.array([zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:])], np.int64)
        return dict(zip(columns, batch.columns)) | {"ids_crc32": pa.array(sums)}

    return map_batches(pieces, checked, "doc_id bigint, piece int, start bigint, length bigint, sequence_id bigint, offset bigint, "
                                        "ids_crc32 bigint")
