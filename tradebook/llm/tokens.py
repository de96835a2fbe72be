"""Token counts of whole texts without moving a word between tasks.

Most words of a corpus are few words said again and again. Their lengths in
tokens go to every worker as one small table; a word outside the table is
encoded by the worker that meets it, which remembers it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.llm.bpe import PlainEncoder, WordCache, WordSplitter, plain_encoder
from tradebook.llm.texts import with_text_columns

# Entries of the table that every worker gets.
FREQUENT_WORDS = 10_000
# Counters of a frequency sketch, and the sketches merged at a time.
_COUNTERS = 32_768
_SKETCHES = 64


def frequent_words(docs: DataFrame, text: str = "text", k: int = FREQUENT_WORDS) -> list[str]:
    """About the ``k`` most frequent space-separated words of all texts, each with its leading space.

    Every task sums its words up in a sketch of fixed size; the sketches are
    merged in two steps, so no task receives more than a bounded number.
    """
    sketches = (docs.select(F.explode(F.split(F.col(text).cast("string"), " ")).alias("word"))
                .where("word > ''")
                .groupBy((F.spark_partition_id() % _SKETCHES).alias("part"))
                .agg(F.expr(f"approx_top_k_accumulate(word, {_COUNTERS})").alias("sketch")))
    # Grouped by a constant, as without any word there is no sketch to read.
    found = sketches.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {_COUNTERS}), {k})")
                         .alias("top")).first()
    return [" " + row["item"] for row in found["top"] or []] if found else []


def _length(word: str, split: WordSplitter, encode: PlainEncoder) -> int:
    return 1 if word in split.added else len(encode(word))


def text_lengths(texts: list, split: WordSplitter, encode: PlainEncoder) -> list[int]:
    """The number of tokens of each whole text, each encoded in one piece unless it holds an added token."""
    plain = lambda t: not any(a in t for a in split.added)
    return [sum(_length(w, split, encode) for w in ([t] if plain(t) else split.words(t))) if t else 0 for t in texts]


def count_tokens(docs: DataFrame, tokenizer_json: str, frequent: list[str] | None = None,
                 text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, the number of tokens of each whole text.

    Counts equal those of the tokenizer whose file's content is
    ``tokenizer_json`` (plain byte-level BPE; anything else raises ValueError)
    without begin or end tokens; strings of added tokens count as one token.
    Null and empty texts have none. ``frequent`` words (by default those of
    ``docs`` itself) only save work: any word outside it is encoded where it
    occurs. Repeated rows count alike.
    """
    split, encode = WordSplitter(tokenizer_json), plain_encoder(tokenizer_json)
    if frequent is None:
        frequent = frequent_words(docs, text)
    # Only words that a text is cut into are ever looked up.
    whole = [w for w in frequent if split.words("a" + w) == ["a", w]]
    table = docs.sparkSession.sparkContext.broadcast({w: _length(w, split, encode) for w in whole})

    def make():
        split, encode = WordSplitter(tokenizer_json), plain_encoder(tokenizer_json)
        known = WordCache(table.value | dict.fromkeys(split.added, 1))

        def rows(texts: list) -> list[tuple]:
            words = [split.words(t) if t else [] for t in texts]
            known.learn({w: len(encode(w)) for w in known.unknown(set().union(*words))})
            return [(sum(map(known.__getitem__, w)),) for w in words]

        return rows

    return with_text_columns(docs, make, {"n_tokens": "long"}, text)
