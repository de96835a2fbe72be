"""Linear text classifiers on telling words, fitted on a bounded sample of labelled texts."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.llm.texts import with_text_columns

# Labelled texts that a classifier is fitted on, at most.
SAMPLE_ROWS = 6_000
# Telling words per class, and texts of the class that must have one.
FEATURES = 200
LEAST_TEXTS = 5

_WORD = re.compile(r"[^\W\d_]+")
_PREFIXES = (4, 5, 6)
_WORDS_KEPT = 500_000


def forms(word: str) -> set[str]:
    """What a word can be known by: itself, and its beginnings, so that other endings match too."""
    return {word, *(word[:n] + "*" for n in _PREFIXES if len(word) >= n)}


def all_forms(text: str | None) -> set[str]:
    """The forms of all words of a text."""
    return {f for w in set(_WORD.findall(text.lower())) for f in forms(w)} if text else set()


def plain_words(text: str | None) -> list[str]:
    """The lower-cased words between white space, for classes that frequent words tell apart."""
    return text.lower().split() if text else []


def sample(docs: DataFrame, labelled: DataFrame, key: str = "doc_id", rows: int = SAMPLE_ROWS) -> DataFrame:
    """At most ``rows`` rows of ``docs`` with the columns of ``labelled``, chosen by a hash of the key.

    Of rows that repeat a key, the greatest is taken, so one with a text before one without.
    """
    chosen = labelled.where(F.col(key).isNotNull()).orderBy(F.xxhash64(key), key).limit(rows)
    own = [c for c in docs.columns if c != key]
    known = (docs.join(F.broadcast(chosen.select(key)), key, "left_semi")
             .groupBy(key).agg(F.max(F.struct(*own)).alias("greatest")).select(key, "greatest.*"))
    return known.join(F.broadcast(chosen), key)


class Features(dict):
    """The places of the known forms of each word, remembered by word."""

    def __init__(self, known: list[str]):
        super().__init__()
        self.place = {form: n for n, form in enumerate(known)}

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) > _WORDS_KEPT:
            self.clear()
        found = self[word] = tuple(self.place[f] for f in forms(word) if f in self.place)
        return found

    def of(self, text: str | None) -> list[int]:
        """The places of all known forms in a text, each once."""
        words = set(_WORD.findall(text.lower())) if text else ()
        return sorted({n for found in map(self.__getitem__, words) if found for n in found})


def telling_words(texts: DataFrame, classes: dict[str, str], text: str = "text", k: int = FEATURES,
                  found_in: Callable[[str | None], Iterable[str]] = all_forms) -> list[str]:
    """For each class (name to SQL condition), the ``k`` forms that tell it best from the other texts.

    ``found_in`` gives the forms of a text.
    """
    def make():
        return lambda values: [(list(set(found_in(t))),) for t in values]

    sizes = texts.agg(F.count(F.lit(1)).alias("n"), *[F.count_if(F.expr(c)).alias(n) for n, c in classes.items()]).first()
    marked = texts.select(text, *[F.coalesce(F.expr(c), F.lit(False)).alias(n) for n, c in classes.items()])
    counts = (with_text_columns(marked, make, {"found": "array<string>"}, text)
              .select(F.explode("found").alias("form"), *classes).groupBy("form")
              .agg(F.count(F.lit(1)).alias("n"), *[F.count_if(c).alias(c) for c in classes])
              .where(F.greatest(F.lit(0), *[F.col(c) for c in classes]) >= LEAST_TEXTS).checkpoint())
    best: dict[str, None] = {}
    for c in classes:
        inside, outside = max(sizes[c], 1), max(sizes["n"] - sizes[c], 1)
        odds = F.log(((F.col(c) + 0.1) / inside) / ((F.col("n") - F.col(c) + 0.1) / outside))
        top = (counts.where(F.col(c) >= LEAST_TEXTS).select("form", (F.col(c) * odds).alias("tells"))
               .where("tells > 0").orderBy(F.desc("tells"), "form").limit(k))
        best.update(dict.fromkeys(r["form"] for r in top.collect()))
    return list(best)


def matrix(texts: DataFrame, known: list[str], columns: list[str], text: str = "text",
           found_in: Callable[[str | None], Iterable[str]] = all_forms) -> tuple[np.ndarray, list]:
    """The 0/1 features of a bounded sample of texts, and the rows of ``columns``."""
    def make():
        place = {form: n for n, form in enumerate(known)}
        return lambda values: [([place[f] for f in place.keys() & found_in(t)],) for t in values]

    rows = with_text_columns(texts.select(text, *columns), make, {"found": "array<int>"}, text).drop(text).collect()
    x = np.zeros((len(rows), len(known)))
    for n, row in enumerate(rows):
        x[n, row["found"]] = 1
    return x, rows


def logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, penalty: float = 0.3, steps: int = 12) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton's method, the intercept last."""
    x = np.hstack([x, np.ones((len(x), 1))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = logistic(x @ w)
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + np.diag(ridge), x.T @ (y - p) - ridge * w)
        w += step * min(1, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return w
