"""Token alignment, best-fit packing and clustering against brute-force versions. All texts are made up."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedmart.llm import alignment, bins, clusters

TEXTS = ["The cat sat, unquestionably, on 12345 mats.", "a  b\n\n\tc\r\n\x1d d ", " leading", "<s> </s> <|endoftext|> <0x41>", "▁ under",
         "é́ 日本語 😀​ ½", "", None, "\x00 x", "The cat sat, unquestionably, on 12345 mats.", " ", "word " * 3000, "ß" * 700, "antidisestablishmentarianism"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, x, "clash", 1) for i, x in enumerate(TEXTS)] + [(0, TEXTS[0], None, 2), (None, "no id", None, 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, slice string, length int").repartition(3)


def files():
    folder = os.environ["TOKENIZER_DIR"]
    return [f"{folder}/{x}" for x in ("byte_bpe_50k.json", "byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]


def byte_of():
    """Bytes of the characters that a byte-level vocabulary writes them with."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [x for x in range(256) if x not in plain]
    return {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(others)}


def test_alignment_equals_all_pairs(spark, documents):
    json_file, ranks, model = files()
    first, second = Tokenizer.from_file(json_file), sentencepiece.SentencePieceProcessor(model_file=model)
    first.encode_special_tokens = True
    of = byte_of()

    def spans(tokens):
        ends = np.cumsum([len(x) for x in tokens]).tolist()
        return list(zip([0, *ends], ends))

    found, held = [], Counter()
    for row in documents.collect():
        text = row.text or ""
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(of[c] for c in first.id_to_token(x)) for x in a]
        b_bytes = [bytes([x - 3]) if second.is_byte(x) else second.id_to_piece(x).replace("▁", " ").encode() for x in b]
        if b"".join(b_bytes) != (" " + text).encode():
            a, b, a_bytes, b_bytes = [], [], [], []
        assert b"".join(a_bytes) == b"".join(b_bytes)
        x, y = spans(a_bytes), spans(b_bytes)
        pairs, j = [], 0
        for i, (p, q) in enumerate(x):
            while j and y[j][0] > p:
                j -= 1
            for k in range(max(0, j - 2), len(y)):
                if y[k][0] >= q:
                    break
                if y[k][1] > p:
                    pairs.append((a[i], b[k]))
                    j = k
        cuts = sorted({q for _, q in x} & {q for _, q in y})
        groups = [[[], []] for _ in cuts]
        for side, places, ids in ((0, x, a), (1, y, b)):
            for (_, q), token in zip(places, ids):
                groups[int(np.searchsorted(cuts, q))][side].append(str(token))
        found.append((row.doc_id, len(a), len(b), len(cuts), pairs, ";".join("|".join(",".join(s) for s in g) for g in groups)))
        held.update(set(pairs))
    best = defaultdict(int)
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    want = Counter((i, n, m, g, len(p), sum(held[x] == best[x[0]] for x in p), sum(held[x] for x in p),
                    hashlib.sha256(t.encode()).hexdigest() if t else "") for i, n, m, g, p, t in found)
    got = alignment.alignment_statistics(documents, "file://" + ranks, "file://" + model)
    assert Counter(map(tuple, got.collect())) == want
    assert sum(x[1] > 0 for x in want) > 8
    assert alignment.alignment_statistics(documents.limit(0), "file://" + ranks, "file://" + model).count() == 0

    groups = defaultdict(list)
    for r in alignment.token_groups(documents.where("slice = 'clash'"), "file://" + ranks, "file://" + model).collect():
        groups[r.doc_id].append((r.start, r.end, "|".join(",".join(map(str, x)) for x in (r.a_ids, r.b_ids))))
    for i, *_, text in found:
        if i is not None:
            assert ";".join(x[2] for x in sorted(groups[i])) == text
            ends = [0] + [x[1] for x in sorted(groups[i])]
            assert [x[0] for x in sorted(groups[i])] == ends[:-1]


def test_slices_hold_every_text_once(monkeypatch):
    monkeypatch.setattr(alignment, "SLICE", 50)
    parts = list(alignment.slices(pa.array(TEXTS)))
    assert [x or "" for x in TEXTS] == [y for _, x in parts for y in x] and len(parts) > 5
    assert [first for first, _ in parts] == np.cumsum([0, *[len(x) for _, x in parts[:-1]]]).tolist()


def test_best_fit_gives_every_id_once(spark, documents):
    json_file, ranks, _ = files()
    encode = Tokenizer.from_file(json_file).encode
    want = Counter()
    for row in documents.collect():
        ids = [*encode(row.text or "", add_special_tokens=False).ids, 2]
        first = len(ids) % 64 or 64
        cuts = [0, *range(first, len(ids) + 1, 64)]
        want.update((row.doc_id, i, a, tuple(ids[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:])))
    rows = bins.pack_best_fit(documents, "file://" + ranks, length=64).collect()
    assert Counter((r.doc_id, r.piece, r.start, tuple(r.ids)) for r in rows) == want
    filled = defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids)
        filled[r.sequence_id].append((r.offset, r.length))
    for places in filled.values():
        places.sort()
        assert [a for a, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]] and sum(n for _, n in places) <= 64
    assert bins.pack_best_fit(documents.limit(0), "file://" + ranks).count() == 0


def test_open_sequences_take_the_tightest_fit_and_close_the_fullest():
    for most in (3, 50):
        mine, plain, used = bins.OpenSequences(100, most), {}, 0
        for size in np.random.default_rng(most).integers(1, 101, 3000).tolist():
            fits = [space for space in plain.values() if space >= size]
            number, offset = mine.place(size)
            if fits:
                assert 100 - offset == min(fits) == plain.pop(number)
            else:
                if len(plain) == most:
                    closed = min(plain.values())
                    gone = next(x for x in plain if plain[x] == closed and x not in mine.of[closed])
                    del plain[gone]
                assert (number, offset) == (used, 0)
                used += 1
            if offset + size < 100:
                plain[number] = 100 - offset - size
            assert mine.count == len(plain) <= most


def test_few_sequences_are_needed(spark):
    texts = spark.range(4000).select(F.col("id").alias("doc_id"), F.expr("repeat('one ', int(pmod(hash(id), 300)) + 1)").alias("text"))
    rows = bins.pack_best_fit(texts.coalesce(1), "file://" + files()[1], length=512).groupBy("sequence_id").agg(F.sum("length").alias("n"))
    used, total = rows.agg(F.count("*"), F.sum("n")).first()
    assert used <= -(-total // 512) + 2


def plain_clusters(rows, k, rounds, length):
    """Clusters by comparing every vector with every centroid, in Python's whole numbers."""
    kept = [(i, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, v in rows
            if v is not None and len(v) == length and all(x is not None and np.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda x: (hashlib.sha256(f"2:{x[0]}".encode()).hexdigest(), x[0]))[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        of = [nearest(v)[1] for _, v in kept]
        for i in range(len(centroids)):
            mine = [v for (_, v), c in zip(kept, of) if c == i]
            if mine:
                centroids[i] = [sum(x) // len(mine) for x in zip(*mine)]
    out = [(i, *nearest(v)[::-1]) for i, v in kept]
    sums = Counter()
    for _, c, d in out:
        sums[c] += d
    return Counter((i, c, d, sums[c], sum(sums.values()), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
                   for i, c, d in out)


@pytest.mark.parametrize("n", [300, 7])
def test_clusters_equal_a_full_search(spark, n):
    random = np.random.default_rng(n)
    rows = [(i, random.normal(size=8).round(1).tolist()) for i in range(n)]
    rows += [(1000, None), (1001, [1.0] * 7), (1002, [None] + [1.0] * 7), (1003, [float("nan")] * 8), (1004, [float("inf")] * 8), (1005, [0.0] * 8),
             (1006, [0.0] * 8), (1007, []), (3, rows[3][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("cluster", F.lit("clash"))
    got = clusters.cluster_report(table, k=12, rounds=5, length=8)
    assert Counter(map(tuple, got.collect())) == plain_clusters(rows, 12, 5, 8)
    assert clusters.cluster_report(table.limit(0), length=8).count() == 0


def test_large_components_are_refused(spark):
    table = spark.createDataFrame([(1, [1e9] * 8)], "vec_id long, embedding array<double>")
    with pytest.raises(ValueError, match="component"):
        clusters.cluster_report(table, length=8)


def test_transform_search_equals_a_full_one():
    random = np.random.default_rng(0)
    x, c = random.integers(-4, 5, (500, 64)), random.integers(-4, 5, (40, 64))
    c[7] = c[3]
    x[0] = c[3]
    distance = ((x[:, None] - c[None]) ** 2).sum(2)
    found, squares = clusters.nearest_centroids(x, c)
    assert (found == distance.argmin(1)).all() and (squares == distance.min(1)).all() and found[0] == 3


def test_alignment_of_nothing(spark):
    _, ranks, model = files()
    none = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    rows = alignment.alignment_statistics(none, "file://" + ranks, "file://" + model).collect()
    assert sorted(map(tuple, rows)) == [(i, 0, 0, 0, 0, 0, 0, "") for i in (1, 2)]
