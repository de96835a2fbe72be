"""Every corpus operation and pipeline stage on rows with nulls, repeats, long texts and clashing columns."""

from collections import defaultdict

import pytest

import corpus_pipeline
from tradebook.llm import bpe, crf, jobs, lattice, licences, linear, mixing, ngrams, rules, shards, tokens, toxicity

# Names that the operations use for results or on the way to them.
CLASHING = ["id", "item", "key", "low", "group", "text_", "computed", "n_words", "score", "kept", "rate", "copies",
            "tokens", "posteriors", "n_tokens", "domain", "toxic", "is_toxic", "quality", "stays", "rows", "class_id",
            "of_lang", "max_symbols", "copy", "own_2", "stretch", "place", "a.b"]
GOOD = "The river ran past the old mill and on to the sea, where {} boats lay at rest in the evening light."
MIXING = {"en": 0.5, "fr": 0.5}


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", " \n\t", "one", "\U0001f600 é\n" * 3, "a" * 200_000, "word " * 50_000]
    texts += [" ".join(GOOD.format(f"{n}{k}") for k in "abc") for n in range(12)]
    rows = [(n if n % 5 else None, t, ["en", "fr", None][n % 3], None if n % 4 else "web", None) for n, t in enumerate(texts)]
    rows += [rows[8], rows[8], (rows[9][0], "Another text under the same key as one before it.", None, None, 3)]
    table = spark.createDataFrame([(*r, *[7] * len(CLASHING)) for r in rows],
                                  "doc_id long, text string, lang string, source string, n_chars long, "
                                  + ", ".join(f"`{c}` int" for c in CLASHING))
    return table.checkpoint()


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(n, n % 2, int(n % 3 == 0)) for n in range(1, 19)] + [(None, 1, 0), (3, None, None), (4, 0, 0), (4, 0, 0)]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int").checkpoint()


def _operations(docs, labels):
    vocabulary = jobs.tokenizer_file()
    languages = jobs.labelled_languages(docs, labels)
    return {
        "encode and decode": lambda d: bpe.decode(bpe.encode(d, vocabulary), vocabulary),
        "count tokens": lambda d: tokens.count_tokens(d, vocabulary),
        "line quality": lambda d: crf.score_quality(d, crf.fit_field(d, labels)),
        "toxicity": lambda d: toxicity.score_toxicity(d, toxicity.fit_chain(d, labels)),
        "licences": licences.scan_licences,
        "rules": rules.judge,
        "rates": lambda d: mixing.rates(d, languages, MIXING),
        "near-duplicates": ngrams.near_duplicates,
        "shards": lambda d: shards.interleave(d, 3, "doc_id"),
    }


@pytest.mark.parametrize("name", ["encode and decode", "count tokens", "line quality", "toxicity", "licences", "rules",
                                  "rates", "near-duplicates", "shards"])
def test_no_row_is_lost_and_repeated_rows_fare_alike(docs, labels, name):
    operation = _operations(docs, labels)[name]
    found = operation(docs).collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(r.doc_id) for r in docs.select("doc_id").collect())
    if name != "shards":
        assert len({str(r) for r in found if r.doc_id == 8}) == 1
    if name not in ("near-duplicates", "rates"):
        assert all(r["a.b"] == 7 and r["stretch"] == 7 for r in found)
    assert operation(docs.limit(0)).count() == 0


def test_a_repeated_key_gives_the_fitting_sample_one_row(spark):
    docs = spark.createDataFrame([(n % 4, f"text {n}" if n > 9 else None) for n in range(100)], "doc_id long, text string")
    labelled = spark.createDataFrame([(n, n % 2) for n in range(4)], "doc_id long, quality int")
    assert sorted(map(tuple, linear.sample(docs, labelled).collect())) == [
        (0, "text 96", 0), (1, "text 97", 1), (2, "text 98", 0), (3, "text 99", 1)]
    assert linear.sample(docs, labelled, rows=3).count() == 3


def test_different_texts_under_one_key_are_judged_by_themselves(spark):
    a, b, c = (" ".join(f"{x}{n}" for n in range(40)) for x in "abc")
    rows = [(1, a), (2, a + " more"), (2, b), (2, b), (3, b), (4, c), (4, c + " more"), (5, None), (5, ""), (None, c), (None, c)]
    kept = ngrams.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, (r.text or "")[:1]) for r in kept) == [
        (0, "c"), (0, "c"), (1, "a"), (2, "b"), (4, "c"), (5, ""), (5, "")]


def test_vectors_with_null_and_repeated_keys(spark):
    rows = [(None, [1.0, 0.0], 1), (2, [1.0, 0.0], 1), (2, [1.0, 0.0], 1), (3, [1.0, 0.01], 1), (4, [1.0, 0.0], None),
            (5, [1.0, 0.0, 0.0], 1)]
    table = spark.createDataFrame([(*r, 7, 7) for r in rows], "vec_id long, embedding array<double>, label int, item int, cells int")
    found = defaultdict(set)
    for r in lattice.near_duplicates(table).collect():
        found[r.vec_id].add((r.n_links, r.component_id))
    assert found == {None: {(3, 2)}, 2: {(3, 2)}, 3: {(3, 2)}, 4: {(0, 4)}, 5: {(0, 5)}}
    assert lattice.near_duplicates(table.limit(0)).count() == 0


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_keep_the_columns_and_their_values(spark, docs, labels, tmp_path, name, stage):
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    found = stage(spark, docs, str(tmp_path))
    if name != "encode":
        assert found.columns == docs.columns
        assert {tuple(r) for r in found.select(*[f"`{c}`" for c in CLASHING]).collect()} == {(7,) * len(CLASHING)}
    assert found.count() <= docs.count() or name == "mix languages"
    assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
