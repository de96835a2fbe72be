"""From raw documents to token ids: filter, remove near-duplicates, mix, encode.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)`` and
returns the documents that it keeps, with their columns; the last returns the
token ids of each. ``run`` applies them to the documents of a data folder and
writes what each step keeps before the next one reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tradebook.llm import bpe, jobs, mixing, ngrams, rules, toxicity
from tradebook.llm.texts import rows_where
from tradebook.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the chain of toxicity classifiers marks."""
    chain = toxicity.fit_chain(docs, jobs.read_table(spark, data_dir, "labels"))
    return rows_where(docs, lambda d: toxicity.score_toxicity(d, chain), "not is_toxic")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that pass the rules of their language and source."""
    return rows_where(docs, rules.judge, "kept", ("text", "lang", "source"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates: the one with the smallest id."""
    return ngrams.keep_one_of_each(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents so that languages get their target shares; none is dropped."""
    labelled = jobs.labelled_languages(docs, jobs.read_table(spark, data_dir, "labels"))
    return mixing.mix(docs, labelled, jobs.LANGUAGE_SHARES, least=1.0)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document."""
    return bpe.encode(docs, jobs.tokenizer_file()).select("doc_id", "lang", "source", "n_tokens", "token_ids")


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("apply quality rules", apply_quality_rules),
    ("drop near-duplicates", drop_near_duplicates),
    ("mix languages", mix_languages),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over ``documents`` and return the result of the last."""
    docs = jobs.read_table(spark, data_dir, "documents")
    root = work_dir(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
