"""Mixing a corpus to target shares of its domains, with soft membership.

A classifier fitted on labelled texts gives every text a probability for each
domain. Every text then gets a rate, the number of times it is used on
average, such that the expected tokens of each domain meet their target. The
rates are the nonnegative least-squares solution nearest to using everything
once, found by projected gradient steps; a step needs one sum per domain over
all texts and is kept as one number per domain.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradebook.llm import bpe, linear, tokens
from tradebook.llm.texts import free_name, with_text_columns

STEPS = 20
# Share of all tokens by which the totals may miss their targets.
TOLERANCE = 1e-3


class Domains(NamedTuple):
    """The domains' names, the known words, and one column of weights per domain, intercepts last."""

    names: list[str]
    words: list[str]
    weights: np.ndarray


def fit_domains(docs: DataFrame, labelled: DataFrame, names: list[str], key: str = "doc_id") -> Domains:
    """Fit on at most :data:`linear.SAMPLE_ROWS` rows of ``docs`` whose ``domain`` in ``labelled`` is one of ``names``."""
    marked = labelled.where(F.col("domain").isin(names)).groupBy(key).agg(F.min("domain").alias("domain"))
    number = reduce(lambda c, n: c.when(F.col("domain") == names[n], n), range(len(names)), F.when(F.lit(False), -1))
    known = linear.sample(docs.select(key, F.col("text").cast("string").alias("text")),
                          marked.select(key, number.alias("domain")), key).select("text", "domain")
    words = linear.telling_words(known, {f"in_{n}": f"domain = {n}" for n in range(len(names))},
                                found_in=linear.plain_words)
    x, rows = linear.matrix(known, words, ["domain"], found_in=linear.plain_words)
    domain = np.array([r["domain"] for r in rows], int)
    return Domains(names, words, np.column_stack([linear.fit(x, (domain == n).astype(float)) for n in range(len(names))]))


def with_posteriors(docs: DataFrame, domains: Domains, tokenizer_json: str | None = None,
                    text: str = "text") -> DataFrame:
    """``docs`` with ``posteriors``, in the order of the domains, and with ``tokens`` if a tokenizer is given.

    ``tokens`` is the length of the whole text as that tokenizer encodes it.
    Null and empty texts have no tokens and the posteriors of a text without known words.
    """
    def make():
        place = {w: n for n, w in enumerate(domains.words)}
        known = frozenset(place)
        encoder = (bpe.WordSplitter(tokenizer_json), bpe.plain_encoder(tokenizer_json)) if tokenizer_json else None

        def rows(texts: list) -> list[tuple]:
            x = np.zeros((len(texts), len(place)))
            for n, words in enumerate(map(linear.plain_words, texts)):
                x[n, [place[w] for w in known.intersection(words)]] = 1
            p = linear.logistic(x @ domains.weights[:-1] + domains.weights[-1])
            p /= p.sum(axis=1, keepdims=True)
            return list(zip(tokens.text_lengths(texts, *encoder), p) if encoder else zip(p))

        return rows

    columns = {"tokens": "long"} if tokenizer_json else {}
    return with_text_columns(docs, make, columns | {"posteriors": "array<double>"}, text)


def _rate(steps: list[np.ndarray], least: float) -> Column:
    """The rate after projected ``steps``, starting from 1."""
    rate = F.lit(1.0)
    for step in steps:
        rate = F.greatest(F.lit(least), rate - sum(F.col("posteriors")[d] * float(s) for d, s in enumerate(step)))
    return rate


def fit_rates(scored: DataFrame, shares: list[float], least: float = 0.0) -> list[np.ndarray]:
    """The gradient steps whose rates give each domain its share of the expected tokens.

    The total stays that of ``scored`` unless rates must be at least ``least``
    > 0: then it is the smallest total at which no domain has to fall below
    that. Rates are compared weighted by tokens, so a text's length does not
    change its rate. A domain without any token can't be met and is left out.
    """
    n = len(shares)
    p = [F.col("posteriors")[d] for d in range(n)]
    sums = lambda columns: np.array([x or 0.0 for x in scored.agg(*[F.sum(c) for c in columns]).first()])
    overlap = sums([F.col("tokens") * p[a] * p[b] for a in range(n) for b in range(n)]).reshape(n, n)
    now = overlap.sum(axis=1)
    share = np.where(now > 0, shares, 0.0)
    if not share.any():
        return []
    share /= share.sum()
    total = max(now.sum(), (least * now[share > 0] / share[share > 0]).max())
    inverse, steps = np.linalg.pinv(overlap, rcond=1e-9), []
    totals = now
    while len(steps) < STEPS and np.abs(totals - share * total).max() > TOLERANCE * total:
        steps.append(inverse @ (totals - share * total))
        rate = _rate(steps, least)
        totals = sums([F.col("tokens") * rate * c for c in p])
    return steps


def _fitted(scored: DataFrame, domains: Domains, shares: dict[str, float], least: float) -> list[np.ndarray]:
    return fit_rates(scored, [shares[n] for n in domains.names], least) if domains.words else []


def _with_copies(scored: DataFrame, steps: list[np.ndarray], key: str, least: float, seed: int) -> DataFrame:
    chance = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 30)) / F.lit(1 << 30)
    return (scored.withColumn("rate", _rate(steps, least))
            .withColumn("copies", F.floor(F.col("rate") + chance).cast("int")))


def rates(docs: DataFrame, labelled: DataFrame, shares: dict[str, float], key: str = "doc_id",
          least: float = 0.0, seed: int = 0, tokenizer_json: str | None = None) -> DataFrame:
    """``docs`` without ``text``, with ``tokens``, ``posteriors``, ``rate`` and ``copies``.

    ``labelled`` gives some keys a ``domain``, and ``shares`` the target of each
    domain among all tokens, as the tokenizer whose file's content is
    ``tokenizer_json`` (by default :func:`bpe.tokenizer_file`) encodes the
    texts. ``copies`` is the rate rounded up or down by a seeded hash of the
    key, so that it is the rate on average. Without a text labelled with any
    of the domains all rates are 1. Repeated rows get equal results, and input
    columns that have the name of a result are replaced.
    """
    domains = fit_domains(docs, labelled, sorted(shares), key)
    scored = with_posteriors(docs, domains, tokenizer_json or bpe.tokenizer_file()).drop("text").checkpoint()
    return _with_copies(scored, _fitted(scored, domains, shares, least), key, least, seed)


def mix(docs: DataFrame, labelled: DataFrame, shares: dict[str, float], key: str = "doc_id",
        least: float = 0.0, seed: int = 0, tokenizer_json: str | None = None) -> DataFrame:
    """Each row of ``docs`` as often as its ``copies`` in :func:`rates` say, with the columns of ``docs`` only.

    Texts are scored twice, once for the rates and once as they pass, so that
    they need not be stored or moved in between.
    """
    own = {c: free_name(docs, f"own_{n}") for n, c in enumerate(docs.columns) if c not in (key, "text")}
    domains = fit_domains(docs, labelled, sorted(shares), key)
    scored = with_posteriors(docs.select("text"), domains, tokenizer_json or bpe.tokenizer_file())
    steps = _fitted(scored.drop("text").checkpoint(), domains, shares, least)
    rated = _with_copies(with_posteriors(docs.withColumnsRenamed(own), domains), steps, key, least, seed)
    repeated = rated.select("*", F.explode(F.array_repeat(F.lit(1), F.col("copies"))).alias(free_name(rated, "copy")))
    return repeated.select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])
