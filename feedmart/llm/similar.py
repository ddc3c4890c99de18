"""Near-duplicate groups: an exact join of word-shingle sets by Jaccard similarity.

The join follows the universe-partition pigeonhole. Two sets whose similarity
reaches the limit differ in at most H shingles, H following from their sizes.
Hash the universe of shingles into segments: at most H segments can differ, so
among any H + 1 of a set's occupied segments, taken in an order common to all
sets, one is shared by both. Only those H + 1 segments are indexed.

* Sizes are cut into bands, each with its own number of segments; a set whose
  partners reach into the next band is indexed there too.
* Which segments are indexed is decided by cost: the rarest first, by a
  fixed-size count of all shingles. Passages that many documents share are thus
  left out unless a document holds little else.
* A pair is a candidate only if the keys that come before its first common one,
  which must all differ, are no more than H.
* Sets of up to eight shingles that are similar enough are equal or one
  deletion apart. They form one segment, indexed with its one-deletion
  neighbourhood.

* Two sets that share a key are told apart by 2048 bits each, in which every
  shingle flips one. No more bits differ than shingles do.

Every candidate is then checked on the whole sets. Sets are compared by 64-bit
fingerprints of their shingles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.components import connected_components
from feedmart.llm.tables import counted, discard, free_shuffles, lists, map_batches, stored
from feedmart.llm.words import _POWERS, hashed_rows, mix, shingles

TINY = 8
#: Sets up to this size have a segment for each shingle.
SMALL = 255
_SLOTS = 1 << 20
#: 64-bit numbers in a sketch, a power of two. Fewer than a large set's permitted differences would tell nothing apart.
SKETCH = 32
#: How often each key draws a set to compare its others with, before all of them are compared.
DRAWS = 2


def sketch(unique: np.ndarray) -> np.ndarray:
    """``SKETCH`` 64-bit numbers whose bits say how many shingles fall on them, odd or even."""
    odd = np.bincount((unique & np.uint64(64 * SKETCH - 1)).astype(np.int64), minlength=64 * SKETCH) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(44)).astype(np.int64)


def _bands(size: int, percent: int) -> list[tuple[int, int, int]]:
    """Number of segments, largest size and band of every band that a set of ``size`` takes part in.

    0 segments: every shingle is a segment of its own.
    """
    reach, out, low, band = size * 100 // percent, [], TINY + 1, 1
    while low <= reach:
        high = SMALL if band == 1 else 4 * low - 1
        if size <= high:
            share = 2 * high * (100 - percent) / (100 + percent)
            out.append((0 if band == 1 else int(1.35 * share) + 2, high, band))
        low, band = high + 1, band + 1
    return out


def index_keys(unique: np.ndarray, costs: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys under which a set (sorted distinct fingerprints) is indexed, and their places in its order.

    ``costs``: count per slot. Places of keys that hold several shingles are
    given as -1 - place: two such keys may differ in the same shingle.
    """
    size, keys, places = len(unique), [unique[:0]], [np.zeros(0, np.int32)]
    if 0 < size <= TINY:
        total = unique.sum(dtype=np.uint64)
        keys.append(mix(np.append(total - unique, total)))
        places.append(np.zeros(size + 1, np.int32))
    for segments, high, band in _bands(size, percent) if size else ():
        cost = costs[_slot(unique)]
        sums = unique
        if segments:
            segment = unique % np.uint64(segments)
            order = np.argsort(segment, kind="stable")
            segment = segment[order]
            first = np.flatnonzero(np.append(True, segment[1:] != segment[:-1]))
            sums = np.add.reduceat(mix(unique[order]), first) + segment[first] * _POWERS[3]
            cost = np.minimum.reduceat(cost[order], first)
        sums = mix(sums + _POWERS[8 + band])
        differ = (size + min(size * 100 // percent, high)) * (100 - percent) // (100 + percent)
        if len(sums) <= differ:
            raise ValueError("a set fills too few segments to be indexed; give this band more segments")
        keys.append(sums[np.lexsort((sums, cost))[:differ + 1]])
        place = np.arange(differ + 1, dtype=np.int32)
        places.append(-1 - place if segments else place)
    return np.concatenate(keys), np.concatenate(places)


def near_duplicates(documents: DataFrame, percent: int = 80, words: int = 5, lower: bool = True) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of each row of ``documents`` (``doc_id``, ``text``; others are ignored).

    Documents link when 100 * shared shingles >= ``percent`` * all shingles of
    the two; the component is the smallest doc_id that links lead to. A text
    with fewer than ``words`` words is one shingle. A null, empty or blank text
    has none and links with nothing. Rows that repeat a doc_id are documents of
    their own. A row without a doc_id links with nothing and has no component.
    """
    return _grouped(documents, percent, words, lower).drop("text_id")


def _grouped(documents: DataFrame, percent: int, words: int, lower: bool) -> DataFrame:
    """``near_duplicates`` with a checksum of each row's text, ``text_id``."""
    free_shuffles(documents.sparkSession)
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_id"))

    def slots(batch: pa.RecordBatch):
        for row in hashed_rows(batch.column(1), lower):
            yield _slot(shingles(row, words))

    costs = documents.sparkSession.sparkContext.broadcast(counted(documents, slots, _SLOTS).astype(np.uint32))

    def sets_of(batch: pa.RecordBatch) -> tuple[list[np.ndarray], pa.Array]:
        """The set of each row, and one fingerprint for each set."""
        sets = [np.unique(shingles(x, words)) for x in hashed_rows(batch.column(1), lower)]
        sums = np.array([(x.sum(dtype=np.uint64), mix(x).sum(dtype=np.uint64)) for x in sets], np.uint64)
        return sets, pa.array(mix(sums[:, 0] * _POWERS[1] + sums[:, 1]).view(np.int64))

    def indexed(batch: pa.RecordBatch) -> dict:
        sets, names = sets_of(batch)
        found = [index_keys(x, costs.value, percent) for x in sets]
        return {"doc_id": batch.column(0), "text_id": batch.column(2), "n_shingles": pa.array([len(x) for x in sets], pa.int64()),
                "node": names, "bits": lists([sketch(x) for x in sets], pa.int64()),
                "keys": lists([x.view(np.int64) for x, _ in found], pa.int64()),
                "places": lists([x for _, x in found], pa.int32())}

    rows = stored(map_batches(documents, indexed, "doc_id bigint, text_id bigint, n_shingles bigint, node bigint, bits array<bigint>, "
                                                 "keys array<bigint>, places array<int>"), "shingle-keys")
    # Equal sets are one node, which its smallest doc_id stands for; short numbers keep the shuffles small.
    nodes = stored(rows.where("n_shingles > 0 and doc_id is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
                   .withColumn("a", F.monotonically_increasing_id()), "shingle-nodes")
    keyed = (rows.select("node", "doc_id", "n_shingles", "keys", "places").join(nodes, ["node", "doc_id"])
             .select("a", F.col("n_shingles").cast("int").alias("size"), F.explode(F.arrays_zip("keys", "places")).alias("at"))
             .select("a", "size", F.col("at.places").alias("place"), F.col("at.keys").alias("key"))
             .repartition("key"))  # moved once, for the first set of each key and for the join with it
    hubs = (keyed.groupBy("key").agg(F.count("*").alias("n"), F.min(F.struct("a", "size", "place")).alias("hub"))
            .where("n > 1").drop("n"))
    shared = stored(keyed.join(hubs, "key").distinct(), "shingle-shared")
    # The keys have done their work; they are most of what has been written.
    keys, rows = rows, stored(rows.drop("keys", "places"), "shingle-rows")
    discard(keys)
    free_shuffles(documents.sparkSession)
    wanted = nodes.join(shared.select("a").distinct(), "a", "left_semi")

    def whole(batch: pa.RecordBatch) -> dict:
        sets, names = sets_of(batch)
        return {"node": names, "items": lists([x.view(np.int64) for x in sets], pa.int64())}

    texts = documents.join(wanted.select("doc_id").distinct(), "doc_id", "left_semi")
    sets = stored(map_batches(texts, whole, "node bigint, items array<bigint>").dropDuplicates(["node"])
                  .join(wanted, "node").select(F.col("a").alias("id"), "items"), "shingle-sets")

    def linked(pairs: DataFrame) -> DataFrame:
        common = F.size(F.array_intersect("x", "y"))
        return (pairs.distinct().join(sets.select(F.col("id").alias("a"), F.col("items").alias("x")), "a")
                .join(sets.select(F.col("id").alias("b"), F.col("items").alias("y")), "b")
                .where(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b"))

    def possible(size, place, size_b, place_b):
        """Whether two sets with a common key at these places can be similar enough."""
        differ = F.when(place >= 0, place + place_b).otherwise(-1 - F.least(place, place_b))
        return ((F.least(size, size_b) * 100 >= F.greatest(size, size_b) * percent)
                & (differ * (100 + percent) <= (size + size_b) * (100 - percent)))

    # First every set against the first one of each key, which settles most of a large group ...
    hub = F.col("hub")
    near = stored(linked(shared.where((F.col("a") != hub["a"]) & possible(
        F.col("size"), F.col("place"), hub["size"], hub["place"])).select("a", hub["a"].alias("b"))), "links")

    def still_open(places: DataFrame, links: DataFrame) -> DataFrame:
        """``places`` of the keys whose sets are not all in one component yet, with each set's component.

        Keys of the same sets become one key with the best place of each set, as they would only repeat its pairs.
        """
        found = connected_components(links).withColumnRenamed("node", "a")
        placed = places.join(found, "a", "left").withColumn("component", F.coalesce("component", "a"))
        placed = placed.withColumn("single", F.col("place") >= 0)
        keys = (placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                          F.bit_xor(F.xxhash64("a", "single")).alias("members"))
                .where("low < high").select("key", "members"))
        return (placed.join(keys, "key").groupBy(F.col("members").alias("key"), "a", "size", "component", "single")
                .agg(F.when(F.col("single"), F.min("place")).otherwise(F.max("place")).alias("place")).drop("single"))

    def across_components(places: DataFrame, others: DataFrame, which: str) -> DataFrame:
        """Pairs of sets with a common key that are in two components and may be similar, by their places and sketches."""
        others = others.toDF(*[x if x == "key" else f"{x}_b" for x in others.columns])
        flipped = sum((F.bit_count(F.col(f"bits{i}").bitwiseXOR(F.col(f"bits{i}_b"))) for i in range(1, SKETCH)),
                      F.bit_count(F.col("bits0").bitwiseXOR(F.col("bits0_b"))))
        return (places.join(others, "key").where("component <> component_b").where(which)
                .where(possible(*[F.col(x) for x in ("size", "place", "size_b", "place_b")]))
                .where(flipped * (100 + percent) <= (F.col("size") + F.col("size_b")) * (100 - percent))
                .select(F.least("a", "a_b").alias("a"), F.greatest("a", "a_b").alias("b")))

    def sketched(places: DataFrame) -> DataFrame:
        wanted = nodes.join(places.select("a").distinct(), "a", "left_semi")
        return places.join(rows.select("node", "doc_id", "bits").join(wanted, ["node", "doc_id"]).dropDuplicates(["a"])
                           .select("a", *[F.col("bits")[i].alias(f"bits{i}") for i in range(SKETCH)]), "a")

    free_shuffles(documents.sparkSession)
    placed = stored(sketched(still_open(shared.select("key", "a", "size", "place"), near)), "shingle-open")
    # ... then against one that each key draws anew. A set has many keys, so it meets many others of a large group ...
    for turn in range(DRAWS):
        ticket = F.xxhash64("key", "a", F.lit(turn)).alias("ticket")
        drawn = (placed.groupBy("key").agg(F.min(F.struct(ticket, *[x for x in placed.columns if x != "key"])).alias("drawn"))
                 .select("key", "drawn.*").drop("ticket"))
        near = stored(near.unionByName(linked(across_components(placed, drawn, "a <> a_b"))), "links")
        free_shuffles(documents.sparkSession)
        placed = stored(sketched(still_open(placed.select("key", "a", "size", "place"), near)), "shingle-open")
    # ... and at last, within a key, all sets that are not yet in one component.
    found = connected_components(near.unionByName(linked(across_components(placed, placed, "a < a_b"))))

    grouped = (nodes.join(found.withColumnRenamed("node", "a"), "a", "left")
               .select("node", "doc_id", F.coalesce("component", "a").alias("component")))
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    names = grouped.join(smallest, "component").select("node", "component_id")
    linking = F.when(F.col("n_shingles") > 0, F.col("node"))
    return (rows.select("doc_id", "text_id", "n_shingles", linking.alias("node")).join(names, "node", "left")
            .select("doc_id", "text_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def one_of_each_group(documents: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """``documents`` without near copies: of each group the smallest doc_id stays; columns unchanged.

    Rows without words or without a doc_id stay, and so do repeated rows of a
    document that stays. Of two texts with one doc_id, only the one that is a near copy goes.
    """
    copies = (_grouped(documents, percent, words, True).where("component_id <> doc_id")
              .select(F.col("doc_id").alias("copy_id"), F.col("text_id").alias("copy_text")).distinct())
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text_id"))
    return rows.join(copies, (F.col("id") == F.col("copy_id")) & (F.col("text_id") == F.col("copy_text")), "left_anti").select("row.*")
