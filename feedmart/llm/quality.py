"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its state depends on what the line and its two
neighbours look like and on the neighbours' states. The chain learns from
documents marked as a whole: all lines of a document carry its mark. A
document's score is the mean probability of its lines being good, weighted by
their lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.tables import lists, map_batches
from feedmart.llm.words import text_slices, word_hashes, word_spans

#: Documents that a model learns from at most; a chain of some hundred weights needs no more.
MAX_TRAINING_DOCUMENTS = 6000
#: Lines of a text up to which it is learned from. Every text is scored.
MOST_LINES = 5000
#: Lines, padding included, that are scored in one step unless a single text has more.
BLOCK = 1 << 18

_KINDS = [np.isin(np.arange(256), np.frombuffer(chars, np.uint8)) for chars in (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&<>@^~=+_\\{}[]", b"!?", b"|", b".,;:'\"()-/", b" \t\v\f\r")]
_KINDS.append(np.arange(256) >= 128)
N_FEATURES = len(_KINDS) + 5


def line_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice of rows: lines of each row, bytes of each line, and the features of each line.

    Lines end at line feeds. Every row has at least one line, which may be empty.
    """
    for _, data, bounds in text_slices(texts):
        feeds = np.flatnonzero(data == 10)
        starts = np.sort(np.concatenate([bounds[:-1], feeds + 1]), kind="stable")
        ends = np.append(starts[1:], len(data))
        per_row = np.diff(np.searchsorted(feeds, bounds)) + 1
        ends[np.searchsorted(ends, feeds + 1)] -= 1
        sizes = np.maximum(ends - starts, 0)
        columns = []
        for kind in _KINDS:
            total = np.append(0, np.cumsum(kind[data]))
            columns.append((total[starts + sizes] - total[starts]) / (sizes + 1))
        begins, finishes, _ = word_spans(data, bounds)
        hashes = word_hashes(data, begins, finishes)
        again = np.zeros(len(hashes) + 1)
        again[2:] = np.cumsum(hashes[1:] == hashes[:-1]) if len(hashes) else again[2:]
        first, last = np.searchsorted(begins, starts), np.searchsorted(begins, starts + sizes)
        count = last - first
        columns += [np.log1p(sizes), np.log1p(count), sizes / (count + 1),
                    (again[last] - again[np.minimum(first + 1, last)]) / (count + 1), (count == 0) * 1.0]
        yield per_row, sizes, np.stack(columns, 1)


def with_neighbours(features: np.ndarray, per_row: np.ndarray) -> np.ndarray:
    """Each line's features with those of the lines before and after it in its row (zeros at the ends), and 1."""
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1], features[1:]
    edges = np.cumsum(per_row)
    before[edges[:-1]] = 0
    before[:1] = 0
    after[edges - 1] = 0
    return np.hstack([features, before, after, np.ones((len(features), 1))])


@dataclass
class LineChain:
    """Weights of the chain: how features and neighbouring states speak for a good line."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    steps: np.ndarray

    def inputs(self, features: np.ndarray, per_row: np.ndarray) -> np.ndarray:
        return with_neighbours((features - self.mean) / self.scale, per_row)


def forward_backward(odds: np.ndarray, lengths: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and the expected count of each pair of neighbouring states.

    ``odds``: rows by lines, the log odds of good that the features give.
    """
    n, most = odds.shape
    clipped = np.clip(odds, -30, 30)
    local = np.stack([np.ones_like(clipped), np.exp(clipped)], 2)
    local /= local.sum(2, keepdims=True)
    move = np.exp(steps)
    ahead, back = np.empty((most, n, 2)), np.ones((most, n, 2))
    for t in range(most):
        now = local[:, t] * (ahead[t - 1] @ move if t else 1)
        ahead[t] = now / now.sum(1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(most - 2, -1, -1):
        inner = (lengths > t + 1)[:, None]
        arriving = local[:, t + 1] * back[t + 1]
        now = arriving @ move.T
        back[t] = np.where(inner, now / now.sum(1, keepdims=True), 1)
        both = ahead[t][:, :, None] * move * arriving[:, None, :]
        pairs += (both / both.sum((1, 2), keepdims=True) * inner[:, :, None]).sum(0)
    good = ahead * back
    return (good[..., 1] / good.sum(2)).T, pairs


def _padded(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    held = np.arange(lengths.max()) < lengths[:, None]
    out = np.zeros(held.shape)
    out[held] = values[np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())]
    return out, held


def fit_chain(documents: list[tuple[int, np.ndarray]], turns: int = 12, rate: float = 0.03) -> LineChain | None:
    """Maximise the likelihood of the marks of ``documents`` (mark, features of its lines) by Adam steps."""
    if not documents:
        return None
    documents = sorted(documents, key=lambda x: len(x[1]))
    flat = np.concatenate([x for _, x in documents])
    chain = LineChain(flat.mean(0), flat.std(0) + 1e-3, np.zeros(3 * N_FEATURES + 1), np.zeros((2, 2)))
    batches = [documents[i:i + 64] for i in range(0, len(documents), 64)]
    slope, bend, turn = np.zeros(3 * N_FEATURES + 5), np.zeros(3 * N_FEATURES + 5), 0
    order = np.random.default_rng(7)
    for _ in range(turns):
        for k in order.permutation(len(batches)):
            lengths = np.array([len(x) for _, x in batches[k]])
            marks = np.array([m for m, _ in batches[k]])
            inputs = chain.inputs(np.concatenate([x for _, x in batches[k]]), lengths)
            odds, held = _padded(inputs @ chain.weights, np.cumsum(lengths) - lengths, lengths)
            good, pairs = forward_backward(odds, lengths, chain.steps)
            seen = np.diag([((lengths - 1) * (marks == 0)).sum(), ((lengths - 1) * (marks == 1)).sum()])
            step = np.concatenate([(np.repeat(marks, lengths) - good[held]) @ inputs, (seen - pairs).ravel()])
            step = step / lengths.sum() - 1e-4 * np.concatenate([chain.weights, chain.steps.ravel()])
            turn += 1
            slope, bend = 0.9 * slope + 0.1 * step, 0.99 * bend + 0.01 * step ** 2
            move = rate * slope / (1 - 0.9 ** turn) / (np.sqrt(bend / (1 - 0.99 ** turn)) + 1e-8)
            chain.weights = chain.weights + move[:-4]
            chain.steps = np.clip(chain.steps + move[-4:].reshape(2, 2), -4, 4)
    return chain


def score_texts(texts: pa.Array, chain: LineChain | None) -> np.ndarray:
    """Quality of each text, 0 to 1: the mean chance of its lines being good, by length."""
    if chain is None:
        return np.ones(len(texts))
    out = []
    for per_row, sizes, features in line_features(texts):
        odds = chain.inputs(features, per_row) @ chain.weights
        starts, score = np.cumsum(per_row) - per_row, np.empty(len(per_row))
        order, i = np.argsort(per_row, kind="stable"), 0
        while i < len(order):
            # Texts are padded to the longest of their block, so a long one has few beside it.
            places = per_row[order[i:i + 256]] * np.arange(1, len(order[i:i + 256]) + 1)
            rows = order[i:i + max(1, int(np.searchsorted(places, BLOCK, "right")))]
            i += len(rows)
            mine, held = _padded(odds, starts[rows], per_row[rows])
            weight, _ = _padded(sizes + 1.0, starts[rows], per_row[rows])
            good, _ = forward_backward(mine, per_row[rows], chain.steps)
            score[rows] = (good * weight).sum(1) / weight.sum(1)
        out.append(score)
    return np.concatenate(out) if out else np.zeros(0)


def learn_quality(documents: DataFrame, labels: DataFrame, most: int = MAX_TRAINING_DOCUMENTS) -> LineChain | None:
    """Fit the chain to at most ``most`` documents of ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Ids with contradicting or no marks are left out, and so are texts of more than
    ``MOST_LINES`` lines. The documents are those with the smallest hash of their id. None without any marked document; every text then scores 1.
    """
    marked = (labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id")
              .agg(F.min("quality").alias("mark"), F.max("quality").alias("most")).where("mark = most")
              .select("doc_id", "mark").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    chosen = documents.select("doc_id", "text").join(F.broadcast(marked), "doc_id").select("mark", "text")

    def measured(batch: pa.RecordBatch) -> dict:
        rows = []
        for per_row, _, features in line_features(batch.column(1)):
            ends = np.cumsum(per_row) * N_FEATURES
            rows += [x if len(x) <= MOST_LINES * N_FEATURES else x[:0] for x in np.split(features.ravel(), ends[:-1])]
        return {"mark": batch.column(0).cast(pa.int32()), "features": lists(rows, pa.float32())}

    found = map_batches(chosen, measured, "mark int, features array<float>").toArrow()
    return fit_chain([(int(m), x.values.to_numpy().reshape(-1, N_FEATURES).astype(float))
                      for m, x in zip(found["mark"].to_pylist(), found["features"]) if len(x)])


def quality_score(text: Column, chain: LineChain | None) -> Column:
    """The quality of a text column: 0 to 1, higher is better; null and empty texts are scored as one empty line."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(texts, chain), pa.float64())

    return score(text)
