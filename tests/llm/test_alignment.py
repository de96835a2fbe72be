"""Token alignment of two vocabularies against a walk over both token lists, on made-up texts."""

import os
import tracemalloc
from collections import Counter, defaultdict, deque

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tradebook.llm import alignment, bpe

TEXTS = [None, "", "The river ran past the old mill.", "the river  ran\n\nfast", "<|endoftext|> and <s> are plain here",
         "éß 漢字 \U0001f600", "a▁b", " leading", "x", "river river river", "tokenisation of uncommonwords " * 400]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.tokenizer_file()


@pytest.fixture(scope="module")
def pieces():
    return alignment.model_file("piece_bpe_32k.model")


def _spelled(text, library, model, spellings):
    """Both token lists as (id, bytes); none where either does not give the text back."""
    a = [(i, spellings[i]) for i in library.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode())
         for i in model.encode(text) for p in [model.id_to_piece(i)]]
    both = {b"".join(t for _, t in side) for side in (a, b)}
    return (a, b) if both == {(" " + text).encode()} else ([], [])


def _walk(a, b):
    """Groups and links, with one byte's owner on either side at a time."""
    owners = [[n for n, (_, t) in enumerate(side) for _ in t] for side in (a, b)]
    links = sorted(set(zip(*owners)))
    groups, reached = [], (-1, -1)
    for x, y in links:
        if x > reached[0] and y > reached[1]:
            groups.append(([], []))
        for side, n, last in ((0, x, reached[0]), (1, y, reached[1])):
            if n > last:
                groups[-1][side].append((a, b)[side][n][0])
        reached = max(x, reached[0]), max(y, reached[1])
    return ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups), [(a[x][0], b[y][0]) for x, y in links]


def test_groups_and_counts_equal_a_walk_over_the_bytes(spark, vocabulary, pieces):
    library = Tokenizer.from_str(vocabulary)
    library.encode_special_tokens = True
    model, spellings = sentencepiece.SentencePieceProcessor(model_proto=pieces), bpe.spellings(vocabulary)
    tokens = [_spelled(t, library, model, spellings) if t else ([], []) for t in TEXTS]
    walked = [_walk(*t) for t in tokens]
    counts = Counter(pair for _, links in walked for pair in links)
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    docs = spark.createDataFrame([(n, t, 7) for n, t in enumerate(TEXTS)], "doc_id long, text string, row int")
    aligned = alignment.align(docs, vocabulary, pieces)
    found = alignment.with_link_counts(aligned, alignment.vocabulary_size(pieces)).collect()
    assert {r.doc_id: (r.n_a, r.n_b, r.groups, r.n_links, r.n_best, r.count_sum, r.row) for r in found} == {
        n: (len(a), len(b), groups, len(links), sum(counts[p] == highest[p[1]] for p in links),
            sum(counts[p] for p in links), 7) for n, ((a, b), (groups, links)) in enumerate(zip(tokens, walked))}
    assert {r.doc_id: r.n_groups for r in found} == {n: len(g.split(";")) if g else 0 for n, (g, _) in enumerate(walked)}
    assert [not a for a, _ in tokens] == [t in (None, "", "a▁b") for t in TEXTS]


def test_rare_pairs_are_joined_and_count_alike(spark, vocabulary, pieces, monkeypatch):
    docs = spark.createDataFrame([(n, t) for n, t in enumerate(TEXTS * 2)], "doc_id long, text string")
    counted = lambda: sorted(alignment.with_link_counts(
        alignment.align(docs, vocabulary, pieces).drop("text", "groups"), alignment.vocabulary_size(pieces)).collect())
    usual = counted()
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", 20)
    assert counted() == usual
    assert alignment.with_link_counts(alignment.align(docs.limit(0), vocabulary, pieces), 32_000).count() == 0


def test_memory_does_not_follow_the_number_of_texts(vocabulary, pieces, monkeypatch):
    monkeypatch.setattr(alignment, "with_text_columns", lambda docs, make, *_: make())
    align = alignment.align(None, vocabulary, pieces)
    texts = [f"The river ran past mill {n} and on to the sea. " * 40 for n in range(500)]
    tracemalloc.start()
    deque(align(texts), maxlen=0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 << 20


def test_pointers_lead_to_the_last_token_of_a_long_group():
    # A's tokens end at even places, B's at odd ones but for the last: one group.
    ends_a = np.arange(2, 2002, 2)
    ends_b = np.append(np.arange(1, 2000, 2), 2000)
    group_a, group_b = alignment.group_ends(ends_a, ends_b)
    assert set(group_a) == set(group_b) == {999}


def test_a_tokenizer_folder_can_be_named(tmp_path):
    (tmp_path / "model").write_bytes(b"content")
    assert alignment.model_file("model", os.fspath(tmp_path)) == b"content"
