"""Cases at the edges of the corpus operators: few or tied rows, long texts, clashing names. All texts are made up."""

import io
import resource

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from feedmart.llm import line_runs, neighbours, quality, similar, warc


def found(spark, vectors, **settings):
    table = spark.createDataFrame([(i, list(map(float, x))) for i, x in enumerate(vectors)], "vec_id long, embedding array<double>")
    rows = neighbours.nearest(table, table.where("vec_id = 0"), **settings).orderBy("rank").collect()
    return [r.vec_id for r in rows]


def test_few_and_tied_vectors(spark):
    random = np.random.default_rng(4)
    assert len(found(spark, random.normal(size=(12, 6)))) == 10
    assert len(found(spark, random.normal(size=(4, 6)))) == 3
    # All others are equally far from the first.
    assert found(spark, [[0.5] * 60, *np.eye(60)], visits=300) == list(range(1, 11))


def test_a_record_is_found_wherever_a_chunk_ends(monkeypatch):
    page = warc.record(7, "http://example.invalid/", b"some content", None, "2024-01-01T00:00:00Z")
    for before in range(40):
        for chunk in (16, 64):
            monkeypatch.setattr(warc, "CHUNK", chunk)
            content = b"\x00" * before + page
            assert len(list(warc.records_from(io.BytesIO(content), 0, len(content)))) == 1


def test_a_long_text_among_short_ones_is_scored_in_little_memory():
    chain = quality.fit_chain([(1, np.ones((3, quality.N_FEATURES))), (0, np.zeros((2, quality.N_FEATURES)))])
    texts = ["a line\n" * 3] * 255
    alone = quality.score_texts(pa.array(texts), chain)
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    scores = quality.score_texts(pa.array([*texts, "x\n" * 60_000]), chain)
    assert np.allclose(scores[:-1], alone) and 0 <= scores[-1] <= 1
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 400_000


def test_sketches_never_show_more_differences_than_there_are():
    random = np.random.default_rng(3)
    for n, changed in ((300, 20), (300, 90), (4000, 500)):
        a = random.integers(0, 2**63, n).astype(np.uint64)
        b = np.concatenate([a[changed:], random.integers(0, 2**63, changed).astype(np.uint64)])
        bits = np.bitwise_count((similar.sketch(a) ^ similar.sketch(b)).view(np.uint64)).sum()
        assert 0 < bits <= 2 * changed


def test_long_near_copies_link_and_other_texts_of_an_id_stay(spark):
    random = np.random.default_rng(6)
    base = [f"w{x}" for x in random.integers(0, 10**6, 900)]
    near = [x if i % 60 else "new" for i, x in enumerate(base)]   # 15 changes cost 75 of 896 shingles
    far = [x if i % 25 else "new" for i, x in enumerate(base)]
    other = " ".join(f"v{x}" for x in random.integers(0, 10**6, 300))
    rows = [(1, " ".join(base), 9), (2, " ".join(near), 9), (3, " ".join(far), 9), (2, other, 9), (1, " ".join(base), 9)]
    table = spark.createDataFrame(rows, "doc_id long, text string, copy_id long")
    groups = {(r.doc_id, r.component_id) for r in similar.near_duplicates(table).collect()}
    assert groups == {(1, 1), (2, 1), (2, 2), (3, 3)}
    left = similar.one_of_each_group(table)
    assert left.columns == table.columns
    assert sorted((r.doc_id, r.text == other) for r in left.collect()) == [(1, False), (1, False), (2, True), (3, False)]


def test_sketches_tell_large_sets_apart():
    random = np.random.default_rng(5)
    shared, a, b = (random.integers(0, 2**63, n).astype(np.uint64) for n in (1200, 800, 800))
    bits = np.bitwise_count((similar.sketch(np.append(shared, a)) ^ similar.sketch(np.append(shared, b))).view(np.uint64)).sum()
    assert bits * 180 > 4000 * 20


def test_a_group_of_near_copies_equals_all_pairs(spark):
    random = np.random.default_rng(8)
    base, rows = [f"w{x}" for x in random.integers(0, 10**6, 150)], []
    for i in range(120):
        text = list(base)
        for at in random.integers(0, 150, random.integers(1, 7)):
            text[at] = f"new{i}_{at}"
        rows.append((i, text))
    sets, group = [{tuple(x[k:k + 5]) for k in range(146)} for _, x in rows], list(range(120))
    links = [(i, j) for i in range(120) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    for _ in rows:
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    table = spark.createDataFrame([(i, " ".join(x)) for i, x in rows], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in similar.near_duplicates(table).collect()} == dict(enumerate(group))
    assert 1 < len(set(group)) < 120


def test_no_filter_counts_the_words_of_runs(spark):
    table = spark.createDataFrame([(1, "a b\nc"), (2, "a b\nc")], "doc_id long, text string")
    plan = line_runs.remove_repeated_lines(table)._jdf.queryExecution().optimizedPlan().toString()
    assert "slice(" in plan and not [x for x in plan.split("\n") if "Filter" in x and "slice(" in x]
    assert line_runs.remove_repeated_lines(table).where(F.col("doc_id") == 1).count() == 1


def test_repeated_runs_equal_a_comparison_of_all_lines(spark):
    random = np.random.default_rng(4)
    texts = {i: [" ".join("abc"[x] * (x + 1)) for x in random.integers(0, 3, random.integers(1, 30))] for i in range(12)}
    texts[12] = texts[3] + texts[5] + texts[3]
    kept, earlier = {}, []
    for i, lines in texts.items():
        gone = set()
        for at in range(len(lines)):
            longest = 0
            for other, start in earlier:
                n = 0
                while at + n < len(lines) and start + n < len(texts[other]) and lines[at + n] == texts[other][start + n]:
                    n += 1
                longest = max(longest, n)
            if len(" ".join(lines[at:at + longest]).split()) >= 10:
                gone |= set(range(at, at + longest))
            earlier.append((i, at))
        kept[i] = "\n".join(x for n, x in enumerate(lines) if n not in gone)
    rows = [(i, "\n".join(x)) for i, x in texts.items()]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.row.doc_id: r.kept for r in line_runs.without_repeated_lines(table).collect()} == kept != dict(rows)
