"""Corpus operations against brute force, exact round trips and held-out labels, on small made-up rows."""

import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradebook.llm import (bpe, crf, jobs, lattice, licences, links, mixing, ngrams, rules, shards,
                           tokens, toxicity)

WORDS = [f"w{n}" for n in range(400)]


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.tokenizer_file()


def _text(seed, n=60):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def _docs(spark, texts):
    """Documents with null sources, and with columns whose names the operations use too."""
    rows = [(n, t, "en", "a" if n % 3 else None, 7, "x") for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int, item string")


ODD = [None, "", " ", "\n\n", "one", "<|endoftext|>", "a<|endoftext|>b  c\n", "éß 漢字 \U0001f600‍",
       "՘x ₏1", "don't  stop\t\r\n 1234", "-" * 3000, "ab" * 20000]


def test_tokens_equal_the_library_and_decode_to_the_text(spark, vocabulary):
    texts = ODD + [_text(n) for n in range(5)]
    library = Tokenizer.from_str(vocabulary)
    docs = _docs(spark, texts)
    encoded = bpe.encode(docs, vocabulary)
    want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    got = {r.doc_id: r for r in bpe.decode(encoded, vocabulary).collect()}
    assert [np.frombuffer(got[n].token_ids, "<u4").tolist() for n in range(len(texts))] == want
    assert [got[n].decoded for n in range(len(texts))] == [t or "" for t in texts]
    counted = tokens.count_tokens(docs, vocabulary).collect()
    assert {r.doc_id: r.n_tokens for r in counted} == {n: len(ids) for n, ids in enumerate(want)}
    assert tokens.text_lengths(texts, bpe.WordSplitter(vocabulary), bpe.plain_encoder(vocabulary)) == list(map(len, want))
    assert tokens.count_tokens(docs.limit(0), vocabulary).count() == 0


def _components(pairs, n):
    root = list(range(n))
    for _ in range(n):
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicate_texts_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(links, "BLOCK_WEIGHT", 1000)  # several blocks to a group
    texts = [None, "", "one two", "one two"] + [_text(n) for n in range(10)]
    for n in range(30):  # near copies of one text, and exact copies of some
        words = _text(0).split()
        words[(7 * n) % 60] = f"edit{n % 20}"
        texts.append(" ".join(words))
    grams = [{tuple((t or "").split()[i:i + 5]) for i in range(max(1, len((t or "").split()) - 4))} if (t or "").split()
             else set() for t in texts]
    pairs = [(a, b) for a in range(len(texts)) for b in range(a) if grams[a] and grams[b]
             and len(grams[a] & grams[b]) / len(grams[a] | grams[b]) >= 0.8]
    degree, root = Counter(x for p in pairs for x in p), _components(pairs, len(texts))
    got = {r.doc_id: (r.class_id, r.n_links) for r in ngrams.near_duplicates(_docs(spark, texts)).collect()}
    assert got == {n: (root[n], degree[n]) for n in range(len(texts))}
    kept = ngrams.keep_one_of_each(_docs(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root))
    assert ngrams.near_duplicates(_docs(spark, texts).limit(0)).count() == 0


def test_signatures_part_boilerplate_and_keep_near_copies():
    shared = _text(1, 600)
    factors = ngrams._multipliers(*ngrams.bands_and_rows())
    boilerplate = [ngrams.signature(ngrams.ngram_set(f"{shared} {_text(n, 600)}"), factors)[1] for n in range(2, 300)]
    assert not ngrams.similar_signatures(boilerplate, None).any()
    # Of two texts that differ in 11 % of their length at either end, four fifths are shared.
    words = [_text(n, 900).split() for n in range(200)]
    ends = [[ngrams.signature(ngrams.ngram_set(" ".join(w[at:at + 805])), factors)[1] for at in (0, 90)] for w in words]
    assert all(ngrams.similar_signatures([a], [b]).all() for a, b in ends)
    linked = ngrams.similar_signatures([x for pair in ends for x in pair], None)
    assert np.array_equal(np.argwhere(np.triu(linked)), [(n, n + 1) for n in range(0, 400, 2)])


def test_keys_of_the_same_items_count_once(spark):
    keys = [(i, k) for k, items in enumerate(["ab", "ab", "abc", "a", "bc", "abc"]) for i in items]
    found = links.shared_keys(spark.createDataFrame(keys, "item string, key long")).collect()
    assert sorted((r.key, r.item) for r in found) == [(0, "a"), (0, "b"), (2, "a"), (2, "b"), (2, "c"), (4, "b"), (4, "c")]


def test_near_duplicate_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(12, 16))
    rows = [(base[n % 12] + rng.normal(size=16) * 0.03 * (n // 12)).tolist() for n in range(72)] + [base[0].tolist()] * 3
    rows += [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [], (2 * base[1]).tolist()]
    label = [n % 2 if n < 72 else 0 if n < 75 else 1 for n in range(len(rows))]
    label[5] = None
    table = spark.createDataFrame(list(zip(range(len(rows)), rows, label)), "vec_id long, embedding array<double>, label int")
    unit = [lattice.unit_vector(v) for v in rows]
    pairs = [(a, b) for a in range(len(rows)) for b in range(a) if unit[a] is not None and unit[b] is not None
             and label[a] is not None and label[a] == label[b] and unit[a] @ unit[b] >= 0.98]
    degree, root = Counter(x for p in pairs for x in p), _components(pairs, len(rows))
    got = {r.vec_id: (r.component_id, r.n_links, r.kept) for r in lattice.near_duplicates(table).collect()}
    assert got == {n: (root[n], degree[n], root[n] == n) for n in range(len(rows))}


@pytest.mark.parametrize("hubs", [1, 1000])
def test_components_of_a_long_chain_and_a_star(spark, monkeypatch, hubs):
    monkeypatch.setattr(links, "HUBS", hubs)
    edges = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 130)] + [(7, 7)]
    found = {r.item: r.root for r in links.components(spark.createDataFrame(edges, "item long, low long")).collect()}
    assert found == {n: 0 for n in range(41)} | {n: 100 for n in range(100, 130)}
    assert links.components(spark.createDataFrame([], "item long, low long")).count() == 0


def test_stars_are_not_linked_anew(spark):
    edges = spark.createDataFrame([(n, n % 10) for n in range(10, 200)], "item long, low long")
    context = spark.sparkContext
    context.setJobGroup("stars", "components of stars")
    found = {r.item: r.root for r in links.components(edges).collect()}
    context.setLocalProperty("spark.jobGroup.id", None)
    assert found == {n: n % 10 for n in range(200)}
    jobs_run = [context.statusTracker().getJobInfo(j) for j in context.statusTracker().getJobIdsForGroup("stars")]
    # Each stage leaves files for each of its tasks, however few the rows.
    assert 0 < len({s for job in jobs_run for s in job.stageIds}) <= 12


def test_texts_are_moved_once_to_drop_near_duplicates(spark, tmp_path):
    docs = _docs(spark, [_text(n % 7) for n in range(20)])
    docs.union(docs).write.parquet(f"{tmp_path}/docs")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = ngrams.keep_one_of_each(spark.read.parquet(f"{tmp_path}/docs"))
        assert sorted(r.doc_id for r in kept.collect()) == list(range(7))
        plan = kept._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "ReusedExchange" in plan


def test_shards_hold_the_mixture_and_slots_have_no_gaps(spark):
    rows = [(n, "big" if n % 3 else None if n % 2 else f"s{n % 7}", n) for n in range(1003)]
    table = spark.createDataFrame(rows, "key long, source string, slot long")
    got = shards.interleave(table, 8, "key").collect()
    sizes, mixture = Counter(r.shard for r in got), Counter((r.source, r.shard) for r in got)
    assert sorted(r.key for r in got) == list(range(1003)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in got} == {(s, k) for s, n in sizes.items() for k in range(n)}
    for source in {r.source for r in got}:
        counts = [mixture[source, s] for s in range(8)]
        assert max(counts) - min(counts) <= 2
    assert {tuple(r) for r in got} == {tuple(r) for r in shards.interleave(table.repartition(3), 8, "key").collect()}
    assert shards.interleave(table.limit(0), 8, "key").count() == 0


def test_licence_phrases_equal_a_plain_search(spark):
    texts = [None, "", "The MIT License.", "mit license MIT  LICENSE", "under the GNU General\nPublic License v3",
             "Licensed under CC BY-NC 4.0. cc by", "apache licensed", "permit license"]
    phrases = {tuple(p.split()): label for p, label in licences.PHRASES.items()}
    got = {r.doc_id: r for r in licences.scan_licences(_docs(spark, texts)).collect()}
    for n, t in enumerate(texts):
        words = [w.decode() for w in licences.words_of(t)]
        found = [(i, label) for p, label in phrases.items() for i in range(len(words)) if tuple(words[i:i + len(p)]) == p]
        assert got[n].places == sorted(i for i, _ in found) and got[n].n_words == len(words)
        assert got[n].base_labels == ",".join(sorted({label for _, label in found}))
        assert {label for _, label in found} <= set(got[n].labels.split(","))
    notice = licences.NOTICES[0][1].upper() + ", and so on"
    assert licences.scan_licences(_docs(spark, [notice])).first().labels == "mit"


def test_counts_of_the_quality_rules(spark):
    assert rules.repeated_words("a b c d e x a b c d e".split()) == 10
    assert rules.repeated_words(["a"] * 6) == 6 and rules.repeated_words("a b c d e f".split()) == 0
    assert rules.text_counts("a# b\n\n \na# b\né") == (5, 7, 2, 1, 0, 2, 2)
    texts = [_text(n) for n in range(30)] + [None, "", "few words", "$$ %% " * 3 + _text(99).replace(" ", " ## ")]
    got = {r.doc_id: r for r in rules.judge(_docs(spark, texts)).collect()}
    assert len(got) == len(texts) and all(got[n].kept for n in range(30))
    assert [got[n].base_failed for n in (30, 31, 32, 33)] == [True, True, True, False] and not got[33].kept
    assert rules.judge(_docs(spark, texts).limit(0)).count() == 0


def test_junk_in_a_third_of_a_source_is_still_rejected(spark):
    junk = {n for n in range(300) if n % 3 == 0}  # made-up symbol junk
    texts = [_text(n).replace(" ", " ## ") if n in junk else _text(n) for n in range(300)]
    docs = _docs(spark, texts).withColumn("source", F.lit("web"))
    assert {r.doc_id for r in rules.judge(docs).collect() if not r.kept} == junk


def test_what_is_usual_equals_exact_quantiles(spark):
    draw = random.Random(5)
    rows = [(lang, lang + source, " ".join("x" * draw.randint(least, least + 8) for _ in range(40)))
            for lang, source, least, n in (("en", "a", 2, 400), ("en", "b", 6, 50), ("de", "a", 9, 250)) for _ in range(n)]
    lengths = [(lang, source, np.mean([len(w) for w in text.split()])) for lang, source, text in rows]

    def exact(lang, source):
        """Median and spread of a group, averaged with those of its language and of all by their sizes."""
        middle = spread = None
        for group in ([v for *_, v in lengths], [v for l, _, v in lengths if l == lang],
                      [v for l, s, v in lengths if (l, s) == (lang, source)]):
            low, own = np.quantile(group, [rules.LOW, 0.5])
            share = len(group) / (len(group) + rules.PRIOR_ROWS) if middle else 1
            apart = share * (1 - share) * abs(own - (middle or 0))
            spread = share * (own - low) + (1 - share) * (spread or 0) + apart
            middle = share * own + (1 - share) * (middle or 0)
        return middle, spread

    limits = rules.thresholds(rules.measure(spark.createDataFrame(rows, "lang string, source string, text string")))
    found = {(r.of_lang, r.of_source): (r.usual_word_length, r.spread_word_length) for r in limits.collect()}
    assert set(found) == {("en", "ena"), ("en", "enb"), ("de", "dea")}
    for group, values in found.items():
        assert values == pytest.approx(exact(*group), rel=0.05)


def test_a_text_is_judged_by_what_its_source_usually_shows(spark):
    def written(n, mark):
        return " ".join(w + mark if k % 2 else w for k, w in enumerate(_text(n).split()))

    # Made-up code has brackets after every other word; prose, three quarters of the texts, has none.
    rows = [(n, written(n, "" if n % 4 else "()"), "en", "prose" if n % 4 else "code") for n in range(800)]
    rows += [(900, written(900, "()"), "en", "code"), (901, written(900, "()"), "en", "prose")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert [r.doc_id for r in rules.judge(docs).where("not kept").collect()] == [901]


def test_one_more_document_hardly_moves_a_limit(spark):
    def limit(n):
        rows = [("en", "large", "word " * 20)] * 400 + [("en", "small", "longerwords " * 20)] * n
        found = rules.thresholds(rules.measure(spark.createDataFrame(rows, "lang string, source string, text string")))
        return found.where("of_source = 'small'").first().usual_word_length

    few, less, more, many = map(limit, (1, 99, 100, 390))
    assert few < 5 < less <= more < less + 0.1 and more + 1 < many < 11


def test_rates_meet_their_targets_and_every_text_can_be_kept(spark):
    words = {"en": "the of and is with", "fr": "le la des et avec"}
    texts = [" ".join(random.Random(n).choices((words["fr"] if n % 4 == 0 else words["en"]).split(), k=20 + n % 9))
             for n in range(200)]
    docs = _docs(spark, [*texts, None, ""])
    labelled = spark.createDataFrame([(n, "fr" if n % 4 == 0 else "en") for n in range(0, 200, 3)], "doc_id long, domain string")
    shares = {"en": 0.5, "fr": 0.5}
    rows = mixing.rates(docs, labelled, shares).collect()
    used = np.sum([np.array(r.posteriors) * r.tokens * r.rate for r in rows], axis=0)
    assert np.allclose(used / used.sum(), [0.5, 0.5], atol=0.01) and len(rows) == 202
    mixed = mixing.mix(docs, labelled, shares, least=1.0)
    assert mixed.columns == docs.columns and {r.doc_id for r in mixed.collect()} >= set(range(200))
    assert {r.rate for r in mixing.rates(docs, labelled.limit(0), shares).collect()} == {1.0}


def test_shares_hold_on_encoded_texts(spark, vocabulary):
    words = {"en": "the of and is with", "fr": "desquelles auxquelles vraisemblablement néanmoins aujourd'hui"}
    domain = ["fr" if n % 2 else "en" for n in range(200)]
    texts = [" ".join(random.Random(n).choices(words[d].split(), k=20 + n % 9)) for n, d in enumerate(domain)]
    docs = _docs(spark, texts)
    labelled = spark.createDataFrame(list(enumerate(domain)), "doc_id long, domain string")
    used = Counter()
    for r in bpe.encode(docs, vocabulary).join(mixing.rates(docs.select("doc_id", "text"), labelled, {"en": 0.6, "fr": 0.4})
                                               .select("doc_id", "rate"), "doc_id").collect():
        used[domain[r.doc_id]] += r.rate * r.n_tokens
    assert abs(used["en"] / sum(used.values()) - 0.6) < 0.01


def test_classifiers_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = {r.doc_id: r for r in jobs.read_table(spark, folder, "labels").collect()}
    quality = [r for r in jobs.document_quality(spark, folder).collect() if r.held_out and r.doc_id in labels]
    assert np.mean([r.predicted == labels[r.doc_id].quality for r in quality]) > 0.95
    docs, marked = jobs.read_table(spark, folder, "documents"), jobs.read_table(spark, folder, "labels")
    chain = toxicity.fit_chain(docs, marked.where("doc_id % 3 != 0"))
    found = [r for r in toxicity.score_toxicity(docs.where("doc_id % 3 = 0"), chain).collect() if r.doc_id in labels]
    assert np.mean([r.is_toxic == bool(labels[r.doc_id].toxic) for r in found]) > 0.93
    assert np.mean([r.is_toxic for r in found if not labels[r.doc_id].toxic]) < 0.02


def test_marginals_equal_the_sum_over_all_labellings():
    rng = np.random.default_rng(0)
    score, step = rng.normal(size=(1, 4)), rng.normal(size=(2, 2))
    weight = {}
    for code in range(16):
        y = [code >> k & 1 for k in range(4)]
        weight[tuple(y)] = np.exp(sum(score[0, k] * y[k] for k in range(4)) + sum(step[a, b] for a, b in zip(y, y[1:])))
    bad, _ = crf.marginals(score, np.ones((1, 4), bool), step)
    assert np.allclose(bad[0], [sum(w for y, w in weight.items() if y[k]) / sum(weight.values()) for k in range(4)])


def test_classifiers_without_labels_and_with_odd_texts(spark):
    docs, none = _docs(spark, ODD), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.score for r in crf.score_quality(docs, crf.fit_field(docs, none)).collect()} == {0.5}
    assert not any(r.is_toxic for r in toxicity.score_toxicity(docs, toxicity.fit_chain(docs, none)).collect())


def test_a_text_of_many_short_lines_is_scored_whole_in_little_memory():
    draw = np.random.default_rng(1)
    field = crf.Field(draw.normal(size=3 * crf.OWN), draw.normal(size=(2, 2)), np.array([1.0, 0.0]), 0.5)
    short = [[b"a b", b"##", b"A1"], [b"one"]]
    long = [b"%d #" % (n % 7) for n in range(100_000)]

    def quality(texts):
        return crf.quality_of([crf.line_scores(t, field.node) for t in texts],
                              [np.array(list(map(len, t)), float) for t in texts], field.step)

    tracemalloc.start()
    together = quality([long, *short * 20])
    assert tracemalloc.get_traced_memory()[1] < 60 << 20
    tracemalloc.stop()
    assert np.allclose(together[1:3], [quality([t])[0] for t in short])
    # A change in the last lines counts.
    assert abs(quality([long[:-50_000] + [b"plain words"] * 50_000])[0] - together[0]) > 1e-3
    own = np.array([crf.line_features(x) for x in long[:300]])
    assert np.allclose(crf.line_scores(long[:300], field.node), crf.with_neighbours(own) @ field.node)


def test_kinds_of_abuse_part_words_that_do_not_go_together():
    rng = np.random.default_rng(0)
    kind = rng.integers(0, 2, 300)
    x = (rng.random((300, 8)) < np.where(kind[:, None] == (np.arange(8) >= 4), 0.8, 0.05)).astype(float)
    toxic = np.arange(300) < 200
    found = toxicity.kinds(x, toxic)
    first = found[toxic, 0] == kind[toxic]
    assert max(first.mean(), 1 - first.mean()) > 0.9 and not found[~toxic].any()
    assert not toxicity.kinds(x, np.zeros(300, bool)).any() and not toxicity.kinds(x[:0], toxic[:0]).any()


def test_earlier_categories_change_later_ones():
    weights = {"kind_a": np.array([4.0, -2.0]), "kind_b": np.array([0.0, 3.0, -1.0]), "toxic": np.array([0.0, 1.0, 2.0, -1.0])}
    a, b, toxic = toxicity.Chain(["word"], weights).probabilities(np.array([[0.0], [1.0]])).T
    assert np.allclose(b, 1 / (1 + np.exp(1 - 3 * a))) and np.allclose(toxic, 1 / (1 + np.exp(1 - a - 2 * b)))
