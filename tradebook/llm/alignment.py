"""Aligning the tokens of two tokenizers over the same text.

Both tokenizers cut a text at places of their own. Tokens that overlap belong
together, and so do those that overlap through others: each such group spells
the same bytes in both vocabularies. How often two ids are linked over a whole
corpus tells which token of one vocabulary stands for which of the other.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.llm.bpe import plain_encoder, spellings
from tradebook.llm.texts import free_name, with_text_columns
from tradebook.session import work_dir

# Bytes of text aligned at a time, but for longer texts.
_BYTES_AT_ONCE = 1 << 18
# Id pairs with at least one link in so many are looked up in a table that
# every task gets, which can't hold more pairs than that.
FREQUENT_PAIRS = 200_000

_SEPARATORS = (",", "|", ";")


def model_file(name: str, folder: str | None = None) -> bytes:
    """The content of a piece model's file in ``folder`` (by default, the environment's TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def vocabulary_size(piece_model: bytes) -> int:
    return sentencepiece.SentencePieceProcessor(model_proto=piece_model).get_piece_size()


class _Tokenizers:
    """Both tokenizers, the bytes of each of their tokens, and ids in print with what follows them."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        self.encode = plain_encoder(tokenizer_json)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        spelled = spellings(tokenizer_json)
        self.bytes_a = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.bytes_b = [bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(names)]
        self.size_a, self.size_b = np.array(list(map(len, self.bytes_a))), np.array(list(map(len, self.bytes_b)))
        self.printed = np.array([[f"{i}{mark}" for i in range(max(len(self.bytes_a), len(self.bytes_b)))]
                                 for mark in _SEPARATORS], object)


@lru_cache(maxsize=1)
def _tokenizers(tokenizer_json: str, piece_model: bytes) -> _Tokenizers:
    return _Tokenizers(tokenizer_json, piece_model)


def group_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last A token of the group of each A token and of each B token.

    ``ends_a`` and ``ends_b`` are where the tokens end; both cover the same
    bytes. Every token points to the overlapping token that reaches farthest
    to the right, an A token being preferred to a B token that ends with it.
    Following the pointers twice as far each time leads all tokens of a group
    to its last one.
    """
    n = len(ends_a)
    farthest_b = np.searchsorted(ends_b, ends_a)
    last = ends_b[farthest_b] == ends_a
    pointer = np.concatenate([np.where(last, np.arange(n), n + farthest_b), np.searchsorted(ends_a, ends_b)])
    while True:
        farther = pointer[pointer]
        if (farther == pointer).all():
            return pointer[:n], pointer[n:]
        pointer = farther


def _aligned(known: _Tokenizers, tokens: list[tuple[list[int], list[int]]]) -> Iterator[tuple]:
    """For texts of at least a byte each: counts of tokens, groups and links, the groups, and id pairs."""
    sizes = np.array([(len(a), len(b)) for a, b in tokens])
    a, b = (np.concatenate([t[side] for t in tokens]).astype(np.int64) for side in (0, 1))
    text_a, text_b = (np.repeat(np.arange(len(tokens)), sizes[:, side]) for side in (0, 1))
    ends_a, ends_b = np.cumsum(known.size_a[a]), np.cumsum(known.size_b[b])
    group_a, group_b = group_ends(ends_a, ends_b)
    n_groups = np.bincount(text_a[group_a == np.arange(len(a))], minlength=len(tokens))

    # An A token overlaps the B tokens from that at its first byte to that at its last.
    first = np.searchsorted(ends_b, ends_a - known.size_a[a], side="right")
    overlaps = np.searchsorted(ends_b, ends_a) - first + 1
    n_links = np.bincount(text_a, overlaps, len(tokens)).astype(np.int64)
    linked_a = np.repeat(np.arange(len(a)), overlaps)
    linked_b = np.arange(len(linked_a)) + np.repeat(first - np.cumsum(overlaps) + overlaps, overlaps)
    width = len(known.bytes_b)
    per_text = len(known.bytes_a) * width
    pairs, times = np.unique(text_a[linked_a] * per_text + a[linked_a] * width + b[linked_b], return_counts=True)
    bounds = np.searchsorted(pairs, np.arange(len(tokens) + 1) * per_text)

    # All ids in print: group by group, A before B.
    side = np.repeat([0, 1], [len(a), len(b)])
    group = np.concatenate([group_a, group_b])
    order = np.argsort(2 * group + side, kind="stable")
    group, side = group[order], side[order]
    mark = np.full(len(order), 2)
    mark[:-1] = np.where(group[1:] != group[:-1], 2, side[1:] != side[:-1])
    printed = known.printed[mark, np.concatenate([a, b])[order]].tolist()
    at = np.concatenate([[0], np.cumsum(sizes.sum(axis=1))]).tolist()
    for n, (n_a, n_b) in enumerate(sizes.tolist()):
        low, high = bounds[n], bounds[n + 1]
        yield (n_a, n_b, int(n_groups[n]), int(n_links[n]), "".join(printed[at[n]:at[n + 1]])[:-1],
               pairs[low:high] - n * per_text, times[low:high])


def align(docs: DataFrame, tokenizer_json: str, piece_model: bytes, text: str = "text") -> DataFrame:
    """``docs`` with the aligned tokens of each whole text under a byte-level BPE (A) and a piece model (B).

    ``tokenizer_json`` and ``piece_model`` are the contents of their files. A
    encodes the text with a space in front, as B adds one itself; strings of
    special tokens are ordinary text. Adds ``n_a`` and ``n_b`` tokens,
    ``n_groups``, ``n_links`` (overlapping pairs of tokens), ``groups`` as
    text (``a,a|b;a|b,b``: the ids of each group in order), and
    ``pairs`` with ``times``: the distinct linked ids, each packed as A id
    times the size of B's vocabulary plus B id, and how many links hold them.
    Null and empty texts have no tokens, nor have texts that one of the
    tokenizers does not give back byte by byte. Repeated rows get equal
    results, and input columns that have the name of a result are replaced.
    """
    nothing = (0, 0, 0, 0, "", [], [])

    def make():
        known = _tokenizers(tokenizer_json, piece_model)

        def rows(texts: list) -> Iterator[tuple]:
            held, size = [], 0
            for n, text in enumerate(texts):
                pair = None
                if text:
                    spelled = f" {text}".encode()
                    pair = known.encode(f" {text}"), known.pieces.encode(text)
                    if (b"".join(map(known.bytes_a.__getitem__, pair[0])) != spelled
                            or b"".join(map(known.bytes_b.__getitem__, pair[1])) != spelled):
                        pair = None
                    else:
                        size += len(spelled)
                held.append(pair)
                if size >= _BYTES_AT_ONCE or n == len(texts) - 1:
                    tokens = [p for p in held if p]
                    found = _aligned(known, tokens) if tokens else iter(())
                    yield from (next(found) if p else nothing for p in held)
                    held, size = [], 0

        return rows

    return with_text_columns(docs, make, {
        "n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups": "string",
        "pairs": "array<long>", "times": "array<long>"}, text)


def with_link_counts(aligned: DataFrame, n_pieces: int) -> DataFrame:
    """``aligned`` without its ``pairs`` and ``times``, with ``n_best`` and ``count_sum``.

    The count of an id pair is the number of links that hold it in all rows of
    ``aligned``. ``n_best`` counts a row's links whose pair has the highest
    count of all pairs with the same B id, and ``count_sum`` adds up the counts
    of its links; both are 0 without links. ``n_pieces`` is the size of B's
    vocabulary. The rows are kept in the shared work folder in between, so
    select only the columns that are needed.

    The frequent pairs, which make up most links, are looked up in a table
    whose size is bounded by :data:`FREQUENT_PAIRS`; only links of rare pairs
    are moved, and none of those is common enough to crowd a task.
    """
    spark = aligned.sparkSession
    path = work_dir(spark, "alignment", uuid.uuid4().hex)
    row = free_name(aligned, "row")
    aligned.withColumn(row, F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)
    links = (stored.select(F.col(row).alias("at"), F.explode(F.arrays_zip("pairs", "times")).alias("link"))
             .select("at", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times")))
    counts = (links.groupBy("pair").agg(F.sum("times").alias("count"))
              .withColumn("piece", (F.col("pair") % n_pieces).cast("int")).checkpoint())
    # One row for each entry of B's vocabulary at most.
    highest = F.broadcast(counts.groupBy("piece").agg(F.max("count").alias("highest")))
    counts = counts.join(highest, "piece").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    total = counts.agg(F.sum("count")).first()[0] or 0
    frequent = F.broadcast(counts.where(F.col("count") * FREQUENT_PAIRS >= total))
    rare = links.join(frequent.select("pair"), "pair", "left_anti").join(counts, "pair")
    sums = (links.join(frequent, "pair").union(rare).groupBy("at")
            .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                 F.sum(F.col("times") * F.col("count")).alias("count_sum")))
    own = [c for c in stored.columns if c.lower() not in {row, "pairs", "times", "n_best", "count_sum"}]
    return (stored.join(sums, stored[row] == sums["at"], "left")
            .select(*[stored[c] for c in own], *[F.coalesce(sums[c], F.lit(0)).alias(c) for c in ("n_best", "count_sum")]))
