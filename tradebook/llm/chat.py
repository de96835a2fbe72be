"""Chat conversations as training text, with a mask of the tokens to learn.

A conversation is rendered whole and encoded once. Where each turn's text lies
in the rendered string is known, the encoder tells where each token lies, and
a binary search finds the tokens of the turns that a model should learn.
"""

from __future__ import annotations

import json
import re
from array import array
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, processors

from tradebook.llm.bpe import spellings
from tradebook.llm.texts import with_text_columns

# Marks of the template, each a token of its own after those of the vocabulary:
# START role BEFORE_TEXT text END, turn after turn.
START, BEFORE_TEXT, END = MARKS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")

# Values of the mask: not learned, learned text, and the mark that ends it.
OTHER, LEARNED, LEARNED_END = 0, 1, 2

_TURNS = "array<struct<role: string, text: string>>"


def escape(text: str) -> str:
    """``text`` without ``<|``, with which every mark begins: a backslash more stands between the two."""
    return re.sub(r"<(\\*\|)", r"<\\\1", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*\|)", r"<\1", text)


def render(turns: list[dict]) -> tuple[str, list[tuple[int, int]]]:
    """A conversation in one string, and from where to where each turn's text lies in it."""
    parts, spans, size = [], [], 0
    for turn in turns:
        head, text = f"{START}{escape(turn['role'] or '')}{BEFORE_TEXT}", escape(turn["text"] or "")
        parts += [head, text, END]
        spans.append((size + len(head), size + len(head) + len(text)))
        size = spans[-1][1] + len(END)
    return "".join(parts), spans


def _encoder(tokenizer_json: str) -> Tokenizer:
    encoder = Tokenizer.from_str(tokenizer_json)
    # A token's place includes its leading space.
    encoder.post_processor = processors.ByteLevel(trim_offsets=False)
    encoder.add_special_tokens(list(MARKS))
    return encoder


def loss_mask(offsets: list[tuple[int, int]], spans: list[tuple[int, int]]) -> bytes:
    """The mask of the tokens at ``offsets``, where the texts in ``spans`` are to be learned."""
    starts, ends = np.array(offsets, np.int64).reshape(-1, 2).T
    mask = np.zeros(len(starts), np.uint8)
    low, high = np.array(spans, np.int64).reshape(-1, 2).T
    for first, last in zip(np.searchsorted(ends, low, side="right"), np.searchsorted(starts, high)):
        mask[first:last] = LEARNED
        mask[last] = LEARNED_END
    return mask.tobytes()


def format_conversations(rows: DataFrame, tokenizer_json: str, key: str = "conv_id",
                         learned_role: str = "assistant") -> DataFrame:
    """One row for each conversation: ``key``, ``n_turns``, ``formatted``, ``token_ids`` and ``loss_mask``.

    ``rows`` has a row for each turn with ``turn`` (its number), ``role`` and
    ``text``. Turns follow each other by number, those without one last, and
    equal numbers by role and text; repeated rows are turns too. A null role or
    text is empty. A row with a null key belongs to no other row and is a
    conversation of its own. Other columns are not used.

    ``token_ids`` packs the ids of ``formatted`` as little-endian unsigned
    32-bit integers, and ``loss_mask`` has one byte for each of them (see
    :data:`OTHER`). Marks inside a text are escaped, and
    :func:`read_conversations` gives all texts back as they were. A
    conversation is one training example and has to fit in one row.
    """
    def make():
        encoder = _encoder(tokenizer_json)

        def formatted(conversations: list) -> list[tuple]:
            found = []
            for turns in conversations:
                text, spans = render(turns)
                encoded = encoder.encode(text, add_special_tokens=False)
                learned = [s for s, turn in zip(spans, turns) if turn["role"] == learned_role]
                found.append((text, array("I", encoded.ids).tobytes(), loss_mask(encoded.offsets, learned)))
            return found

        return formatted

    number, role, text = (F.col(c) for c in ("turn", "role", "text"))
    turn = F.struct(number.isNull().alias("last"), number.alias("turn"), role.cast("string").alias("role"),
                    text.cast("string").alias("text"))
    alone = F.when(F.col(key).isNull(), F.monotonically_increasing_id())
    conversations = (rows.select(F.col(key).alias("key"), alone.alias("alone"), turn.alias("turn"))
                     .groupBy("key", "alone").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
                     .select("key", F.size("turns").cast("long").alias("n_turns"),
                             F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns")))
    columns = {"formatted": "string", "token_ids": "binary", "loss_mask": "binary"}
    return with_text_columns(conversations, make, columns, "turns", _TURNS).select(
        F.col("key").alias(key), "n_turns", *columns)


def read_conversations(formatted: DataFrame, tokenizer_json: str) -> DataFrame:
    """``formatted`` with ``turns`` and ``learned``, read from its ``token_ids`` and ``loss_mask`` alone.

    ``turns`` is a list of ``role`` and ``text``, and ``learned`` lists the
    texts under the mask; empty ones have no token and are not listed. Null
    counts as no tokens.
    """
    def make():
        encoder = _encoder(tokenizer_json)
        added = [t["content"] for t in json.loads(tokenizer_json).get("added_tokens") or []]
        spelled = spellings(tokenizer_json) | {encoder.token_to_id(t): t.encode() for t in [*added, *MARKS]}

        def read(values: list) -> list[tuple]:
            found = []
            for value in values:
                tokens = [spelled[i] for i in array("I", value["token_ids"] or b"")]
                whole = b"".join(tokens).decode("utf-8", "replace")
                turns = [t.removesuffix(END).split(BEFORE_TEXT) for t in whole.split(START)[1:]]
                runs = groupby(zip(value["loss_mask"] or b"", tokens), itemgetter(0))
                learned = [b"".join(t for _, t in run).decode("utf-8", "replace") for m, run in runs if m == LEARNED]
                found.append(([unescape(r) for r, _ in turns], [unescape(t) for _, t in turns],
                              [unescape(t) for t in learned]))
            return found

        return read

    packed = formatted.withColumn("packed", F.struct("token_ids", "loss_mask"))
    columns = {"role": "array<string>", "text": "array<string>", "learned": "array<string>"}
    read = with_text_columns(packed, make, columns, "packed", "struct<token_ids: binary, loss_mask: binary>")
    return read.withColumn("turns", F.arrays_zip("role", "text")).drop("packed", "role", "text")
