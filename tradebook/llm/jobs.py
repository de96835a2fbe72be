"""The corpus operations applied to the tables of a data folder.

Every job takes ``(spark, data_dir)`` and reads ``documents`` (``doc_id``,
``text``, ``lang``, ``source``), ``labels`` (``doc_id``, ``quality``,
``toxic``) or ``embeddings`` (``vec_id``, ``embedding``, ``label``) there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradebook.llm import alignment, bpe, crf, lattice, licences, mixing, ngrams, rules, shards, tokens, toxicity
from tradebook.llm.bpe import tokenizer_file

# Target shares of the corpus by language.
LANGUAGE_SHARES = {"en": 0.5, "de": 0.18, "es": 0.15, "fr": 0.17}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    vocabulary = tokenizer_file()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = bpe.decode(bpe.encode(docs, vocabulary).drop("text"), vocabulary)
    return decoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual its pairings are in the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pieces = alignment.model_file("piece_bpe_32k.model")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = alignment.align(docs, tokenizer_file(), pieces).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "pairs", "times")
    return alignment.with_link_counts(aligned, alignment.vocabulary_size(pieces)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def token_counts(spark: SparkSession, data_dir: str, limit: int = 1024) -> DataFrame:
    """Every document's length in bytes and tokens, and whether it exceeds a context of ``limit``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return (tokens.count_tokens(docs, tokenizer_file())
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names, and where."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return licences.scan_licences(docs).drop("text", "places")


def training_shards(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Every document's shard and its slot there; all shards hold the same mixture of sources."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    return shards.interleave(docs, n_shards, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether the rules of its language and source keep it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    return rules.judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                    "n_repeat_words", "base_failed", "kept")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near-duplicates, its number of links, and whether it stands for the class."""
    found = ngrams.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's component of near-duplicates, its number of links, and whether it stands for them."""
    return lattice.near_duplicates(read_table(spark, data_dir, "embeddings"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of each toxicity category, and whether it is toxic."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    chain = toxicity.fit_chain(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs, chain).drop("text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score; a third of the documents is held out from fitting."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    field = crf.fit_field(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return crf.score_quality(docs, field).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def labelled_languages(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The language, as ``domain``, of the documents that people have labelled."""
    return labels.select("doc_id").distinct().join(docs.select("doc_id", F.col("lang").alias("domain")), "doc_id")


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use every document so that the languages get their target shares of tokens."""
    docs = read_table(spark, data_dir, "documents")
    labelled = labelled_languages(docs, read_table(spark, data_dir, "labels"))
    return mixing.rates(docs.select("doc_id", "text"), labelled, LANGUAGE_SHARES)
