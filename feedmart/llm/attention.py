"""A small causal self-attention model over subword ids, trained and run in numpy.

A subword is predicted by the decisions that lead to it in a Huffman tree of all
subwords, so each has a probability of its own at the cost of a few decisions. What
a decision comes to is first taken from counts: how often it did after the subword
before. From up to ``WINDOW`` subwords before a place, attention then corrects it.
Every subword has a vector to be read by, and every decision one to be made by.

Subwords are numbered by frequency. Counts of what follows what tell the first
``SLOTS`` - 1 apart and take the others as one, so their table has a fixed size.

Texts longer than a window are read in overlapping windows: each subword is
scored once, and all but a text's first ones see at least ``OVERLAP`` before them.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np

WINDOW, OVERLAP, WIDTH, INNER, SLOTS, TOP = 32, 4, 8, 16, 2048, 64
_PAST = np.tri(WINDOW, dtype=np.float32)


class Tree(NamedTuple):
    """The decisions, numbered from the root, that lead to every subword, and what counts say about them."""

    first: np.ndarray  #: where each subword's decisions begin in the next two, and the end
    steps: np.ndarray  #: number of the decision
    sides: np.ndarray  #: what it comes to, 1 or -1
    odds: np.ndarray  #: log odds of 1 over all places, for every decision
    shifts: np.ndarray  #: what the slot before (row) adds to them; the last column is for all decisions between rare subwords


def _growth(x: np.ndarray, doublings: int) -> tuple[np.ndarray, np.ndarray]:
    """(1 + x / n) ** n for n = 2 ** ``doublings``, which is near e ** x but far quicker, and the base of the power.

    The base is at least 0.1, so no value vanishes.
    """
    base = x * np.float32(0.5 ** doublings)
    base += np.float32(1)
    np.maximum(base, np.float32(0.1), out=base)
    out = base * base
    for _ in range(doublings - 1):
        out *= out
    return out, base


def numbered(counts: np.ndarray) -> np.ndarray:
    """The number of every id: 0 for the most frequent one."""
    number = np.empty(len(counts), np.int32)
    number[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    return number


def slots_of(numbers: np.ndarray) -> np.ndarray:
    """Slots for the counts of what follows what."""
    return np.minimum(numbers, SLOTS - 1)


def tree_of(counts: np.ndarray, pairs: np.ndarray, extra: float = 5.0) -> Tree:
    """The tree for subwords with these counts, most frequent first, ``SLOTS`` of them or more.

    ``pairs`` says how often each slot (column) follows each other one (row);
    ``extra`` is the weight of a slot's share over all places. Rare subwords have a branch of their own.
    """
    size, mass = len(counts), (counts + 0.01).tolist()
    joined: list[tuple[int, int]] = []

    def join(nodes: list[int]) -> int:
        heap = [(mass[x], x) for x in nodes]
        heapq.heapify(heap)
        while len(heap) > 1:
            low, a = heapq.heappop(heap)
            high, b = heap[0]
            joined.append((a, b))
            mass.append(low + high)
            heapq.heapreplace(heap, (low + high, len(mass) - 1))
        return heap[0][1]

    join([*range(SLOTS - 1), join([*range(SLOTS - 1, size)])])
    ends, above, side = np.array(joined), np.zeros(len(mass), np.int64), np.ones(len(mass), np.int8)
    above[ends] = np.arange(size, len(mass))[:, None]
    side[ends[:, 0]] = -1
    odds = np.diff(np.log(np.array(mass))[ends])[::-1, 0]

    at, leaf, found = np.arange(size), np.arange(size), []
    while len(at):
        found.append((leaf, len(mass) - 1 - above[at], side[at]))
        at = above[at]
        leaf, at = leaf[at < len(mass) - 1], at[at < len(mass) - 1]
    leaves, steps, sides = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(leaves, kind="stable")

    overall = pairs.sum(0) + 0.01
    overall /= overall.sum()
    shares = np.empty((2 * SLOTS - 1, SLOTS), np.float32)
    shares[:SLOTS] = ((pairs + extra * overall) / (pairs.sum(1, keepdims=True) + extra)).T
    shifts = np.zeros((SLOTS, SLOTS), np.float32)
    for row, pair in enumerate(joined[size - SLOTS:], SLOTS):
        a, b = (x if x < size else x - 2 * (size - SLOTS) for x in pair)
        shares[row] = shares[a] + shares[b]
        step = 2 * SLOTS - 2 - row
        shifts[step] = np.log(shares[b] / shares[a]) - odds[step]
    kind = np.min_scalar_type(size)
    return Tree(np.append(0, np.cumsum(np.bincount(leaves))), steps[order].astype(kind), sides[order],
                odds.astype(np.float32), np.ascontiguousarray(shifts.T))


def windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the subwords that each window predicts, and which of them it scores; rows lie between ``bounds``."""
    sizes, step = np.diff(bounds), WINDOW - OVERLAP
    per_row = np.maximum(1, -(-(sizes - OVERLAP) // step)) * (sizes > 0)
    turn = np.arange(per_row.sum()) - np.repeat(np.cumsum(per_row) - per_row, per_row)
    places = (np.repeat(bounds[:-1], per_row) + turn * step)[:, None] + np.arange(WINDOW)
    inside = places < np.repeat(bounds[1:], per_row)[:, None]
    return places, inside & ((turn == 0)[:, None] | (np.arange(WINDOW) >= OVERLAP))


def new_model(size: int, seed: int = 3) -> dict[str, np.ndarray]:
    """Weights for ``size`` subwords that change nothing yet: those of all decisions (``steps``) are 0."""
    random = np.random.default_rng(seed)
    shapes = {"ids": (size, WIDTH), "places": (WINDOW, WIDTH), "q": (WIDTH, WIDTH), "k": (WIDTH, WIDTH), "v": (WIDTH, WIDTH),
              "inner": (2 * WIDTH, INNER), "steps": (size - 1, INNER)}
    scale = {"ids": 0.3, "places": 0.3, "steps": 0}
    return {k: (random.standard_normal(s) * scale.get(k, s[0] ** -0.5)).astype(np.float32) for k, s in shapes.items()}


def attend(model: dict[str, np.ndarray], before: np.ndarray) -> tuple[np.ndarray, tuple]:
    """What the model makes of the subwords before each place (windows by places), a row per place."""
    n = len(before)
    x = (model["ids"].take(before, 0) + model["places"]).reshape(-1, WIDTH)
    q, k, v = ((x @ model[name]).reshape(n, WINDOW, WIDTH) for name in "qkv")
    weight = (q * np.float32(WIDTH ** -0.5)) @ k.transpose(0, 2, 1)
    weight, steep = _growth(weight, 2)
    weight *= _PAST
    weight /= (weight.reshape(-1, WINDOW) @ np.ones((WINDOW, 1), np.float32)).reshape(n, WINDOW, 1)
    seen = np.concatenate([x, (weight @ v).reshape(-1, WIDTH)], 1)
    return np.maximum(seen @ model["inner"], 0), (x, q, k, v, weight, steep, seen)


def decisions(tree: Tree, before: np.ndarray, target: np.ndarray) -> tuple:
    """The decisions that lead to each target: its place among the targets, number, side, and log odds of 1 by counts."""
    begin = tree.first.take(target)
    sizes = tree.first.take(target + 1) - begin
    at = np.repeat(begin - np.cumsum(sizes) + sizes, sizes)
    at += np.arange(len(at))
    steps = tree.steps.take(at)
    odds = tree.shifts.take(np.repeat(slots_of(before) * SLOTS, sizes) + slots_of(steps))
    odds += tree.odds.take(steps)
    return np.repeat(np.arange(len(target)), sizes), steps, tree.sides.take(at), odds


def corrected(weights: np.ndarray, inner: np.ndarray, owner: np.ndarray, steps: np.ndarray, odds: np.ndarray) -> tuple:
    """``odds`` after attention, and which decisions are among the ``TOP`` ones, that are worked out for all places at once."""
    frequent = steps < TOP
    top, rest = np.flatnonzero(frequent), np.flatnonzero(~frequent)
    flat = owner.take(top) * TOP + steps.take(top)
    odds[top] += (inner @ weights[:TOP].T).take(flat)
    odds[rest] += np.einsum("ij,ij->i", inner.take(owner.take(rest), 0), weights.take(steps.take(rest), 0))
    return odds, top, flat, rest


def summed(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ones of ``rows`` and the sum of their ``values``."""
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    return rows[first], np.add.reduceat(values.take(order, 0), first)


def slopes(model: dict[str, np.ndarray], tree: Tree, before: np.ndarray, target: np.ndarray) -> list[tuple]:
    """Gradient of the mean log probability of the targets that aren't negative: names of weights, their rows, and slopes."""
    inner, (x, q, k, v, weight, steep, seen) = attend(model, before)
    places = np.flatnonzero(target.ravel() >= 0)
    owner, steps, sides, odds = decisions(tree, before.take(places), target.take(places))
    owner, weights = places.take(owner), model["steps"]
    odds, top, flat, rest = corrected(weights, inner, owner, steps, odds)
    miss = sides / ((1 + np.exp(np.minimum(sides * odds, np.float32(80)))) * np.float32(len(places)))
    spread = np.zeros((len(inner), TOP), np.float32)
    spread.ravel()[flat] = miss.take(top)
    d = spread @ weights[:TOP]
    grad = [("steps", slice(TOP), spread.T @ inner)]
    if len(rest):
        owner, steps, miss = owner[rest], steps[rest], miss[rest, None]
        grad.append(("steps", *summed(steps, miss * inner.take(owner, 0))))
        at, more = summed(owner, miss * weights.take(steps, 0))
        d[at] += more
    d *= inner > 0
    grad.append(("inner", slice(None), seen.T @ d))
    d = d @ model["inner"].T
    dx, dread = d[:, :WIDTH].copy(), d[:, WIDTH:].reshape(v.shape)
    dweight = dread @ v.transpose(0, 2, 1)
    dscore = weight * (dweight - np.einsum("abc,abc->ab", dweight, weight)[..., None]) / steep * np.float32(WIDTH ** -0.5)
    for name, part in {"q": dscore @ k, "k": dscore.transpose(0, 2, 1) @ q, "v": weight.transpose(0, 2, 1) @ dread}.items():
        part = part.reshape(-1, WIDTH)
        grad.append((name, slice(None), x.T @ part))
        dx += part @ model[name].T
    return [*grad, ("places", slice(None), dx.reshape(*before.shape, WIDTH).sum(0)),
            ("ids", *summed(before.ravel().astype(tree.steps.dtype), dx))]


def train(model: dict[str, np.ndarray], tree: Tree, rows: np.ndarray, uses: dict[str, np.ndarray], rate: float = 0.01,
          batch: int = 128) -> None:
    """Adam steps over ``rows``: windows of WINDOW + 1 subwords, -1 after a text's end.

    Changes ``model``, and adds to ``uses`` how many steps have changed each row of its weights.
    """
    slope, bend = ({k: np.zeros_like(v) for k, v in model.items()} for _ in range(2))
    order = np.random.default_rng(5).permutation(len(rows))
    for n, i in enumerate(range(0, len(order), batch), 1):
        part = rows[order[i:i + batch]]
        for k, at, g in slopes(model, tree, np.maximum(part[:, :-1], 0), part[:, 1:]):
            mean, square = slope[k][at], bend[k][at]
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            if not isinstance(at, slice):
                slope[k][at], bend[k][at] = mean, square
            model[k][at] += rate / (1 - 0.9 ** n) * mean / (np.sqrt(square / (1 - 0.99 ** n)) + 1e-8)
            uses[k][at] += 1


def before_each(ids: np.ndarray, bounds: np.ndarray, end: int) -> np.ndarray:
    """What precedes each place; a row's first one follows ``end``. No row is empty."""
    before = np.append(end, ids[:-1])
    before[bounds[:-1]] = end
    return before


def lessons(ids: np.ndarray, bounds: np.ndarray, end: int, turn: int, turns: int) -> np.ndarray:
    """The windows to learn from in one of ``turns`` turns, as rows for ``train``; every window has its turn."""
    places = windows(bounds)[0][turn::turns]
    stop = bounds[np.searchsorted(bounds, places[:, 0], "right")]
    targets = np.where(places < stop[:, None], ids[np.minimum(places, len(ids) - 1)], -1)
    return np.column_stack([before_each(ids, bounds, end)[places[:, 0]], targets])


def score(model: dict[str, np.ndarray], tree: Tree, ids: np.ndarray, bounds: np.ndarray, end: int) -> np.ndarray:
    """Natural log probability of every place of the rows between ``bounds``."""
    before = before_each(ids, bounds, end)
    places, scored = windows(bounds)
    logs = np.zeros(len(ids))
    for i in range(0, len(places), 64):
        at, mine = np.minimum(places[i:i + 64], len(ids) - 1), scored[i:i + 64]
        inner, _ = attend(model, before[at])
        own = at[mine]
        owner, steps, sides, odds = decisions(tree, before[own], ids[own])
        odds = corrected(model["steps"], inner[mine.ravel()], owner, steps, odds)[0]
        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        logs[own] = -np.add.reduceat(np.log(1 + np.exp(np.minimum(-sides * odds, np.float32(80)))), first)
    return logs
