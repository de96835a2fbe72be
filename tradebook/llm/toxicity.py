"""Toxicity by a chain of classifiers, one category after the other.

Categories of abuse go together. Each category's linear model sees the words
of a text and the probabilities of the categories before it; these come from
out-of-fold models while fitting, so a model learns how far to trust them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.llm import linear
from tradebook.llm.texts import with_text_columns

# The chain in order: two kinds of abuse that the labelled texts show, then toxicity itself.
CATEGORIES = ("kind_a", "kind_b", "toxic")
FOLDS = 3
# Probability from which a text counts as toxic.
THRESHOLD = 0.5


class Chain(NamedTuple):
    """The known words, and for each category its weights: words, earlier categories, intercept."""

    words: list[str]
    weights: dict[str, np.ndarray]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """One column per category, each model fed the columns before its own."""
        for w in self.weights.values():
            x = np.hstack([x, linear.logistic(x @ w[:-1] + w[-1])[:, None]])
        return x[:, len(self.words):]


def kinds(x: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Two kinds of abuse, as columns of 0 and 1: which of the ``toxic`` rows of ``x`` are rich in the words of each.

    The words are parted where they go together least, along the main axis of
    their covariance in toxic texts. A text may be of both kinds or of neither.
    """
    found = np.zeros((len(x), 2))
    own = x[toxic]
    if not own.any():
        return found
    off = own - own.mean(axis=0)
    axis = np.linalg.eigh(off.T @ off)[1][:, -1]
    axis *= np.sign(axis[np.abs(axis).argmax()])
    for n, side in enumerate((np.maximum(axis, 0), np.maximum(-axis, 0))):
        rich = own @ side
        found[toxic, n] = rich > rich.mean()
    return found


def fit_chain(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> Chain:
    """Fit the chain on at most :data:`linear.SAMPLE_ROWS` rows of ``docs`` that ``labels`` marks toxic 0 or 1.

    A category that no labelled text has gets a probability near 0.
    """
    marked = labels.where("toxic in (0, 1)").groupBy(key).agg(F.max("toxic").alias("toxic"))
    known = linear.sample(docs.select(key, F.col("text").cast("string").alias("text")), marked, key)
    words = linear.telling_words(known, {"is_toxic": "toxic = 1"}, k=linear.FEATURES * len(CATEGORIES))
    x, rows = linear.matrix(known.select(F.xxhash64(key).alias("fold"), "text", "toxic"), words, ["fold", "toxic"])
    fold = np.array([r["fold"] % FOLDS for r in rows], int)
    toxic = np.array([r["toxic"] == 1 for r in rows], bool)
    marks = dict(zip(CATEGORIES, np.column_stack([kinds(x, toxic), toxic]).T))
    weights = {}
    for category, y in marks.items():
        if not y.any():
            weights[category] = np.append(np.zeros(x.shape[1]), -10.0)
            x = np.hstack([x, np.zeros((len(x), 1))])
            continue
        weights[category] = linear.fit(x, y)
        unseen = np.zeros(len(x))
        for k in range(FOLDS):
            w = linear.fit(x[fold != k], y[fold != k])
            unseen[fold == k] = linear.logistic(x[fold == k] @ w[:-1] + w[-1])
        x = np.hstack([x, unseen[:, None]])
    return Chain(words, weights)


def score_toxicity(docs: DataFrame, chain: Chain, text: str = "text") -> DataFrame:
    """``docs`` with each category's probability (``p_<category>``) and ``is_toxic``.

    Whole texts are read; null and empty ones have no words, so they are toxic
    only if most labelled texts were. Repeated rows score alike, no row is
    lost, and input columns that have the name of a result are replaced.
    """
    columns = {f"p_{c}": "double" for c in CATEGORIES} | {"is_toxic": "boolean"}

    def make():
        features = linear.Features(chain.words)

        def rows(texts: list) -> list[tuple]:
            x = np.zeros((len(texts), len(chain.words)))
            for n, t in enumerate(texts):
                x[n, features.of(t)] = 1
            return [(*p, p[-1] >= THRESHOLD) for p in chain.probabilities(x).tolist()]

        return rows

    return with_text_columns(docs, make, columns, text)
