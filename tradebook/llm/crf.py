"""Document quality from its lines: a linear-chain conditional random field.

Every line is good or bad. How likely either is depends on the line's own
features, on those of its neighbours, and on the label of the line before it;
forward and backward sums give each line's probability over all labellings
of the text. Their mean, weighted by line length, is the quality of the text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.llm import linear
from tradebook.llm.texts import with_text_columns

# Labelled texts that the model is fitted on, at most, the lines of a training
# sequence (longer texts give several), and the sequences taken of one text,
# evenly spread over it.
SAMPLE_ROWS = 3_000
SEQUENCE = 64
SEQUENCES = 8

# Lines whose features are held at a time, and padded places of texts scored together.
_AT_ONCE = 20_000

_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_DIGITS = b"0123456789"
_SYMBOLS = b"#*$%&|<>=_~^{}[]\\/@+"
_MARKS = b"!?;:"
OWN = 8


def line_features(line: bytes) -> tuple[float, ...]:
    """Shares of kinds of characters, repetition and word length of a line, all about 0 to 1."""
    n, words = len(line) or 1, line.split()
    share = lambda kind: (len(line) - len(line.translate(None, kind))) / n
    return (share(_UPPER), share(_DIGITS), min(1.0, 5 * share(_SYMBOLS)), min(1.0, 5 * share(_MARKS)),
            1 - len(set(words)) / len(words) if words else 0.0, min(1.0, n / (len(words) or 1) / 20),
            min(1.0, len(words) / 50), 1.0)


def _lines(text: str | None) -> list[bytes]:
    return [x for x in text.encode("utf-8", "replace").split(b"\n") if x.strip()] if text else []


def _lengths(lines: list[bytes]) -> np.ndarray:
    return np.array(list(map(len, lines)), float)


def with_neighbours(own: np.ndarray) -> np.ndarray:
    """Each line's features with those of the line before and of the line after it."""
    edge = np.zeros((1, own.shape[1]))
    return np.hstack([own, np.vstack([edge, own])[:len(own)], np.vstack([own, edge])[1:]])


def line_scores(lines: list[bytes], node: np.ndarray) -> np.ndarray:
    """The bad label's score at each line, from a bounded number of features at a time."""
    # What a line's features add to its own score and to those of the lines after and before it.
    weights = node.reshape(3, OWN).T
    added = np.concatenate([np.array([line_features(x) for x in lines[at:at + _AT_ONCE]]) @ weights
                            for at in range(0, len(lines), _AT_ONCE)])
    score = added[:, 0].copy()
    score[1:] += added[:-1, 1]
    score[:-1] += added[1:, 2]
    return score


class Field(NamedTuple):
    """``node``: a bad line's score by feature; ``step``: scores of label pairs; ``scale``: calibration; ``prior``."""

    node: np.ndarray
    step: np.ndarray
    scale: np.ndarray
    prior: float


def _padded(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences side by side, padded to the longest, and which places are real."""
    sizes = np.array([len(p) for p in parts])
    real = np.arange(sizes.max(initial=0)) < sizes[:, None]
    values = np.zeros((*real.shape, *parts[0].shape[1:]))
    values[real] = np.concatenate(parts)
    return values, real


def marginals(score: np.ndarray, real: np.ndarray, step: np.ndarray,
              with_pairs: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Forward-backward sums of all sequences at once.

    ``score`` is the bad label's score at each place. Returns the probability
    of bad at each place, and if wanted of each pair of labels between places.
    """
    n, length = score.shape
    top = np.maximum(score, 0)
    node = np.exp(np.stack([-top, score - top], axis=2))
    move = np.exp(step - step.max())
    forward, backward = np.empty((n, length, 2)), np.ones((n, length, 2))
    forward[:, 0] = node[:, 0] / node[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        f = (forward[:, t - 1] @ move) * node[:, t]
        forward[:, t] = f / f.sum(axis=1, keepdims=True)
    for t in range(length - 2, -1, -1):
        b = (backward[:, t + 1] * node[:, t + 1]) @ move.T
        backward[:, t] = np.where(real[:, t + 1, None], b / b.sum(axis=1, keepdims=True), 1)
    both = forward * backward
    bad = both[..., 1] / both.sum(axis=2)
    if not with_pairs:
        return bad, None
    pairs = forward[:, :-1, :, None] * move * (node * backward)[:, 1:, None, :]
    return bad, pairs / pairs.sum(axis=(2, 3), keepdims=True)


def quality_of(scores: list[np.ndarray], lengths: list[np.ndarray], step: np.ndarray) -> np.ndarray:
    """The length-weighted mean probability that a line is good, for each text with lines."""
    good = np.empty(len(scores))
    # Texts go together as long as padding them to the longest takes little memory.
    order = sorted(range(len(scores)), key=lambda i: len(scores[i]), reverse=True)
    while order:
        together = max(1, _AT_ONCE // len(scores[order[0]]))
        part, order = order[:together], order[together:]
        values, real = _padded([scores[i] for i in part])
        bad, _ = marginals(values, real, step)
        for row, i in enumerate(part):
            good[i] = 1 - np.average(bad[row, :len(lengths[i])], weights=lengths[i])
    return good


def _logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


def _spread(lines: list[bytes]) -> list[bytes]:
    """All lines of a text, or of a long one evenly spread stretches."""
    if len(lines) <= SEQUENCE * SEQUENCES:
        return lines
    starts = np.linspace(0, len(lines) - SEQUENCE, SEQUENCES).astype(int)
    return [x for at in starts for x in lines[at:at + SEQUENCE]]


def fit_field(docs: DataFrame, labels: DataFrame, key: str = "doc_id", steps: int = 200) -> Field:
    """Fit on at most :data:`SAMPLE_ROWS` rows of ``docs`` that ``labels`` marks with quality 0 or 1.

    Of a text with more than :data:`SEQUENCES` times :data:`SEQUENCE` lines, so
    many are used. Lines are taken to be as good as their text is labelled; a last fit of two
    numbers turns mean probabilities of lines into those of texts. Without
    labelled texts of both kinds every text gets the share of good ones, or
    0.5 without any.
    """
    def make():
        sampled = lambda texts: [_spread(_lines(t)) for t in texts]
        return lambda texts: [([v for x in lines for v in line_features(x)], _lengths(lines)) for lines in sampled(texts)]

    marked = labels.where("quality in (0, 1)").groupBy(key).agg(F.min("quality").alias("quality"))
    known = linear.sample(docs.select(key, "text"), marked, key, SAMPLE_ROWS).select("text", "quality")
    rows = with_text_columns(known, make, {"features": "array<double>", "lengths": "array<double>"})
    rows = rows.drop("text").collect()
    prior = float(np.mean([r["quality"] for r in rows])) if rows else 0.5
    rows = [r for r in rows if r["lengths"]]
    width = 3 * OWN
    node, step = np.zeros(width), np.zeros((2, 2))
    if len({r["quality"] for r in rows}) < 2:
        return Field(node, step, np.array([0.0, _logit(np.array(prior))]), prior)
    features = [with_neighbours(np.array(r["features"]).reshape(-1, OWN)) for r in rows]
    lengths = [np.array(r["lengths"]) for r in rows]
    label = np.array([1.0 - r["quality"] for r in rows])
    cut = [(f[at:at + SEQUENCE], y) for f, y in zip(features, label) for at in range(0, len(f), SEQUENCE)]
    values, real = _padded([f for f, _ in cut])
    truth = np.array([y for _, y in cut], int)
    between = real[:, 1:]
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth, truth), between.sum(axis=1))
    # Adam on the mean log-likelihood of a line's label.
    momentum, square = np.zeros(width + 4), np.zeros(width + 4)
    for n in range(1, steps + 1):
        bad, pairs = marginals(values @ node, real, step, with_pairs=True)
        slope = np.concatenate([
            ((np.broadcast_to(truth[:, None], real.shape) - bad) * real).reshape(-1) @ values.reshape(-1, width),
            (seen - (pairs * between[..., None, None]).sum(axis=(0, 1))).ravel()]) / real.sum()
        slope -= 1e-4 * np.concatenate([node, step.ravel()])
        momentum, square = 0.9 * momentum + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        change = 0.1 * momentum / (1 - 0.9 ** n) / (np.sqrt(square / (1 - 0.99 ** n)) + 1e-8)
        node, step = node + change[:width], step + change[width:].reshape(2, 2)
    field = Field(node, step, np.array([1.0, 0.0]), prior)
    mean = _logit(quality_of([f @ node for f in features], lengths, step))
    return field._replace(scale=linear.fit(mean[:, None], 1 - label, penalty=0.01))


def score_quality(docs: DataFrame, field: Field, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that the whole text is of good quality.

    Null, empty and blank texts have no lines and get the share of good texts
    among the labelled ones. Repeated rows score alike and no row is lost; an
    input column named ``score`` is replaced.
    """
    def make():
        def rows(texts: list) -> list[tuple]:
            found = [_lines(t) for t in texts]
            at = [i for i, lines in enumerate(found) if lines]
            scores = np.full(len(texts), field.prior)
            if at:
                good = quality_of([line_scores(found[i], field.node) for i in at], [_lengths(found[i]) for i in at],
                                  field.step)
                scores[at] = linear.logistic(_logit(good) * field.scale[0] + field.scale[1])
            return [(s,) for s in scores.tolist()]

        return rows

    return with_text_columns(docs, make, {"score": "double"}, text)
