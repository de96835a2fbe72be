"""Near-duplicate texts: a Jaccard join on word n-grams.

MinHash signatures are cut into bands, and texts that agree on a whole band
meet. Where their whole signatures look alike too, they are verified on the
full sets of n-grams; texts that share no more than boilerplate part before.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.llm import links
from tradebook.llm.texts import free_name, with_text_columns

# Words in an n-gram, the least similarity of a near-duplicate, and the share
# of pairs at just that similarity that the bands must bring together.
WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
# Hash functions that a signature may have.
HASHES = 160
# Share of pairs at just that similarity whose signatures may look too unlike.
UNLIKE = 1e-5

# N-grams hashed at a time, and n-grams shared by two texts or more that are
# compared at a time: both bound the memory of a step.
_AT_ONCE = 4096
# Distinct words whose hashes a worker keeps.
_WORDS_KEPT = 200_000
# A text counts at least so many n-grams when groups are cut into blocks.
_LEAST_WEIGHT = 250
# Weight of a signature there: up to 5,000 in a block.
_SIGNATURE_WEIGHT = 100


def bands_and_rows(similarity: float = SIMILARITY, recall: float = RECALL, hashes: int = HASHES) -> tuple[int, int]:
    """The number of bands and of rows in each: the most rows whose bands reach ``recall``.

    A pair of the given similarity agrees on a band of r rows with probability
    similarity ** r. More rows keep more unlike pairs apart.
    """
    found = None
    for rows in range(1, hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-similarity ** rows)) if similarity < 1 else 1
        if bands * rows > hashes:
            break
        found = bands, rows
    if found is None:
        raise ValueError("too few hashes for this recall")
    return found


def least_agreement(hashes: int, similarity: float = SIMILARITY, unlike: float = UNLIKE) -> int:
    """On how many of ``hashes`` two signatures agree at least, but for a share ``unlike`` of pairs so similar."""
    fewer = 0.0
    for agreed in range(hashes + 1):
        fewer += math.comb(hashes, agreed) * similarity ** agreed * (1 - similarity) ** (hashes - agreed)
        if fewer > unlike:
            return agreed
    return hashes


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > _WORDS_KEPT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


@lru_cache(maxsize=1)
def _word_hashes() -> _WordHashes:
    return _WordHashes()


def ngram_set(text: str | None) -> np.ndarray:
    """The distinct n-grams of a text's lower-cased words, as sorted 64-bit hashes.

    A text of fewer words is one n-gram; null and empty texts have none.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(_word_hashes().__getitem__, words), np.uint64, len(words))
    n = max(1, len(words) - WORDS + 1)
    grams = np.zeros(n, np.uint64)
    for k in range(min(WORDS, len(words))):
        grams = (grams ^ hashed[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(29)
    return np.unique(grams)


def _multipliers(bands: int, rows: int) -> np.ndarray:
    return np.random.default_rng(0).integers(1, 2 ** 63, (bands, rows), np.uint64) * np.uint64(2) + np.uint64(1)


def signature(grams: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, bytes]:
    """The MinHash signature of a non-empty set of n-grams: a hash of each band, and a byte of each value."""
    flat = factors.reshape(-1, 1)
    least = np.full(len(flat), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(grams), _AT_ONCE):
        np.minimum(least, (flat * grams[None, at:at + _AT_ONCE]).min(axis=1), out=least)
    mixed = (least ^ (least >> np.uint64(31))).reshape(factors.shape) * factors
    bands = mixed.sum(axis=1, dtype=np.uint64) + np.arange(len(factors), dtype=np.uint64)
    return (bands * np.uint64(0x9E3779B97F4A7C15)).view(np.int64), (mixed >> np.uint64(56)).astype(np.uint8).tobytes()


def similar_signatures(left: list, right: list | None) -> np.ndarray:
    """Pairs of signatures that look alike: enough of them to connect all that such pairs connect.

    A signature that was reached is compared only with those not reached yet,
    so a group of near copies takes one pass. Of two blocks only the pairs
    across are returned; those within connect the rest.
    """
    both = left + (right or [])
    waiting, values = np.arange(len(both)), np.frombuffer(b"".join(both), np.uint8).reshape(len(both), -1).T
    enough, rest = least_agreement(len(values)), values
    linked, reached = np.zeros((len(both), len(both)), bool), []
    while len(waiting):
        if reached:
            at = reached.pop()
        else:
            at, waiting, rest = waiting[0], waiting[1:], rest[:, 1:]
        alike = (rest == values[:, at, None]).sum(axis=0, dtype=np.uint8) >= enough
        if alike.any():
            found = waiting[alike]
            linked[at, found] = linked[found, at] = True
            reached.extend(found)
            waiting, rest = waiting[~alike], rest[:, ~alike]
    return linked if right is None else linked[:len(left), len(left):]


def similar_texts(left: list, right: list | None, similarity: float = SIMILARITY) -> np.ndarray:
    """Which pairs of texts have n-gram sets of at least ``similarity`` (Jaccard)."""
    sets = [ngram_set(t) for t in left + (right or [])]
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, gram, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # N-grams of one text only add nothing to any intersection.
    shared = times[gram] > 1
    owner, gram = owner[shared], (np.cumsum(times > 1) - 1)[gram[shared]]
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    cut = len(left) if right is not None else 0
    both = np.zeros((len(left), len(sets) - cut), np.float32)
    last = gram[-1] + 1 if len(gram) else 0
    for at in range(0, last, _AT_ONCE):
        low, high = np.searchsorted(gram, [at, at + _AT_ONCE])
        has = np.zeros((len(sets), min(_AT_ONCE, last - at)), np.float32)
        has[owner[low:high], gram[low:high] - at] = 1
        both += has[:len(left)] @ has[cut:].T
    both = both.astype(np.int64)
    union = sizes[:len(left), None] + sizes[None, cut:] - both
    return both / np.maximum(union, 1) >= similarity


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``class_id`` and ``n_links`` for each row of ``docs``.

    Texts with n-gram sets of :data:`SIMILARITY` or more are linked;
    ``class_id`` is the smallest key that links reach (the row's own if none),
    ``n_links`` the number of other rows linked directly, exact copies
    included. Null and empty texts link with nothing. Rows that repeat a text
    are compared once and counted each; a row with a null key takes part and
    gives its class no id. Other columns are not used.
    """
    bands, rows = bands_and_rows()

    def make():
        factors = _multipliers(bands, rows)

        def signatures(texts: list) -> list[tuple]:
            sets = [ngram_set(t) for t in texts]
            return [(len(s), *signature(s, factors)) if len(s) else (0, [], b"") for s in sets]

        return signatures

    source = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    item = F.unhex(F.md5(F.col("text").cast("binary")))
    signed = (with_text_columns(source.withColumn("item", item), make,
                                {"grams": "long", "bands": "array<long>", "signature": "binary"})
              .select("id", F.when(F.col("grams") > 0, F.col("item")).alias("item"), "grams", "bands", "signature")
              .checkpoint())
    items = (signed.where("item is not null").groupBy("item")
             .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first"), F.first("bands").alias("bands"),
                  F.first("signature").alias("signature"),
                  F.greatest(F.first("grams"), F.lit(_LEAST_WEIGHT)).alias("weight")))
    met = links.shared_keys(items.select("item", F.explode("bands").alias("key")))
    in_bands = met.join(items, "item").select(
        F.col("key").alias("group"), "item", "copies", F.lit(_SIGNATURE_WEIGHT).alias("weight"),
        F.col("signature").alias("payload"))
    alike = links.compare(in_bands.checkpoint(), similar_signatures)
    groups = links.components(alike.select("item", "low")).withColumnRenamed("root", "group")
    # One text for each item that looks like another: that of the row with the smallest key.
    wanted = groups.join(items.drop("bands", "signature"), "item")
    texts = source.select(F.col("id").alias("first"), item.alias("item"), F.col("text").alias("payload"))
    members = (wanted.join(texts, (wanted["item"] == texts["item"]) & wanted["first"].eqNullSafe(texts["first"]))
               .select(wanted["item"], "group", "copies", "weight", "payload"))
    compared = links.compare(members, similar_texts).checkpoint()
    return links.classes(signed.select("id", "item"), compared, "id").select(
        F.col("id").alias(key), "class_id", "n_links")


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each class of near-duplicates: that with the smallest key.

    Of different texts under one key each is judged by itself, and the digest
    decides between near-duplicates among them. Rows that repeat key and text
    are one document, of which one row stays at most. Rows with a null key all
    stay, and so do null and empty texts.
    """
    own = free_name(docs, "document")
    digest = F.coalesce(F.md5(F.col(text).cast("string").cast("binary")), F.lit(""))
    marked = docs.withColumn(own, F.when(F.col(key).isNotNull(), F.struct(F.col(key).alias("key"), digest.alias("digest"))))
    found = (near_duplicates(marked, own, text).where(F.col(own).isNotNull()).groupBy(own)
             .agg(F.bool_or(F.col(own) == F.col("class_id")).alias("stays"), F.count(F.lit(1)).alias("rows"))
             .where("not stays or rows > 1").checkpoint())
    # Both joins read the same rows, so texts are moved once.
    keyed = marked.where(F.col(own).isNotNull())
    repeated = keyed.join(found.where("stays").select(own), own, "left_semi").dropDuplicates([own])
    others = keyed.join(found.select(own), own, "left_anti")
    return others.union(repeated).drop(own).union(docs.where(F.col(key).isNull()))
