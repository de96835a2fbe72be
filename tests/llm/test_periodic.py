"""Periodic runs against a scan of every period, on small made-up texts."""

import random

import numpy as np
import pytest

from tradebook.llm import periodic


def _scanned(words, least=12):
    """Runs by start, then period: each period's stretches of equal words, smallest periods first."""
    runs = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - q:
            end = start
            while end < len(words) - q and words[end] == words[end + q]:
                end += 1
            if end + q - start >= max(least, 2 * q):
                runs.setdefault((start, end + q - start), q)
            start = end + 1
    return sorted(((s, n, q) for (s, n), q in runs.items()), key=lambda r: (r[0], r[2]))


def _texts():
    draw = random.Random(3)
    texts = [None, "", " \n", "one", "a " * 11, "a " * 12, "a b " * 6, "a b c " * 4 + "a b", "é\tb\x0bé b\né b\x1cé " * 5]
    for _ in range(200):
        words = [f"w{draw.randrange(draw.choice([1, 2, 3, 50]))}" for _ in range(draw.randrange(1, 120))]
        at, period = draw.randrange(len(words)), draw.randrange(1, 40)
        texts.append(" ".join(w if n < at else words[at + (n - at) % period] if at + period <= len(words) else w
                              for n, w in enumerate(words)))
    return texts


def test_runs_and_collapsed_texts_equal_a_full_scan(spark):
    texts = _texts()
    docs = spark.createDataFrame([(n, t, 7, 8) for n, t in enumerate(texts)], "doc_id long, text string, start int, runs int")
    found = {r.doc_id: r for r in periodic.collapse_runs(docs).collect()}
    assert len(found) == len(texts)
    for n, text in enumerate(texts):
        words = text.encode().split() if text else []
        runs = _scanned(words)
        repeats = {i for s, size, q in runs for i in range(s + q, s + size)}
        row = found[n]
        assert (row.n_words, [tuple(r) for r in row.runs], row.collapsed, row.start) == (
            len(words), runs, b" ".join(w for i, w in enumerate(words) if i not in repeats).decode(), 7)
    assert periodic.collapse_runs(docs.limit(0)).count() == 0


def test_common_prefixes_equal_a_comparison_word_by_word():
    draw = np.random.default_rng(0)
    words = np.concatenate([draw.integers(0, 2, 400), np.tile(draw.integers(0, 3, 90), 4), [9]])
    common = periodic.CommonPrefixes(words)
    a, b = draw.integers(0, len(words), (2, 3000))
    a, b = a[a != b], b[a != b]
    want = [next(n for n in range(len(words)) if max(i, j) + n == len(words) or words[i + n] != words[j + n])
            for i, j in zip(a, b)]
    assert common(a, b).tolist() == want


@pytest.mark.parametrize("words, run", [([1] * 100_000, (1, 100_000, 1)), ([*range(2, 30_002)] * 3, (1, 90_000, 30_000))])
def test_long_texts_of_one_run(words, run):
    found = periodic.find_runs(np.array([0, *words, 99_999_999]), len(words) // 2)
    assert [tuple(r) for r in found.tolist()] == [run]
