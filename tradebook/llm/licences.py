"""Licence notices in texts, found by their rarest words.

A positional index maps the rarest words of each licence template to their
places in it. Where a text has such a word, the index says where the template
would start; starts on which enough rare words agree are then verified
against the template's mandatory phrases.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.llm.texts import with_text_columns

# Runs of ASCII letters, digits and non-ASCII characters, in UTF-8 with A-Z lower-cased.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

# Phrases that name a licence, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening words of common licence notices: label, words, phrases that must stand in them.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this "
            "software and associated documentation files to deal in the software without restriction",
     ["permission is hereby granted free of charge"]),
    ("bsd", "redistribution and use in source and binary forms with or without modification are "
            "permitted provided that the following conditions are met",
     ["redistribution and use in source and binary forms"]),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or "
            "without fee is hereby granted", ["use copy modify and or distribute this software"]),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms "
            "of the gnu general public license as published by the free software foundation",
     ["is free software", "gnu general public license"]),
    ("mpl", "this source code form is subject to the terms of the mozilla public license",
     ["mozilla public license"]),
    ("apache-2.0", "licensed under the apache license version 2 0", ["apache license version 2 0"]),
    ("gpl-3.0", "licensed under the gnu general public license version 3",
     ["gnu general public license version 3"]),
    ("cc-by-nc", "licensed under cc by nc", ["cc by nc"]),
    ("cc-by-sa", "licensed under cc by sa", ["cc by sa"]),
]

# Words that edits may put between a notice's start and its mandatory phrases.
SLACK = 10


class Template(NamedTuple):
    label: str
    words: tuple[bytes, ...]
    phrases: tuple[tuple[bytes, ...], ...]
    base: bool


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, as :data:`WORD` has them."""
    return WORD.findall(text.encode("utf-8", "replace").lower()) if text else []


def templates() -> list[Template]:
    """The phrases (each its own mandatory phrase) and the notices."""
    split = lambda s: tuple(words_of(s))
    return ([Template(label, split(p), (split(p),), True) for p, label in PHRASES.items()]
            + [Template(label, split(t), tuple(map(split, keys)), False) for label, t, keys in NOTICES])


def licence_word_counts(docs: DataFrame, text: str = "text") -> dict[bytes, int]:
    """In how many of ``docs`` each licence word occurs. Only these few words are counted."""
    vocabulary = sorted({w for t in templates() for w in t.words})
    place = {w: n for n, w in enumerate(vocabulary)}

    def make():
        return lambda texts: [([place[w] for w in place.keys() & words_of(t)],) for t in texts]

    found = with_text_columns(docs.select(text), make, {"licence_words": "array<int>"}, text)
    counts = (found.select(F.explode("licence_words").alias("word")).groupBy("word").count()
              .limit(len(vocabulary)).collect())
    return {vocabulary[r["word"]]: r["count"] for r in counts}


def _find(words: list[bytes], phrase: tuple[bytes, ...], start: int, end: int) -> bool:
    return any(tuple(words[i:i + len(phrase)]) == phrase
               for i in range(max(0, start), min(end, len(words) - len(phrase) + 1)))


class LicenceIndex:
    """The positional index over the rarest words of all templates."""

    def __init__(self, counts: dict[bytes, int], n_docs: int):
        self.templates = templates()
        idf = lambda w: math.log((n_docs + 1) / (counts.get(w, 0) + 1))
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.needed = []
        for n, t in enumerate(self.templates):
            rarest = sorted(set(t.words), key=lambda w: (-idf(w), w))[:1 + len(t.words) // 8]
            places = [(w, p) for p, w in enumerate(t.words) if w in rarest]
            self.needed.append((len(rarest) + 1) // 2)
            for w, p in places:
                self.postings[w].append((n, p))

    def matches(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        """Verified (template, start, share of its words in place), by template and start."""
        if self.postings.keys().isdisjoint(words):
            return []
        agreed = Counter((t, i - p) for i, w in enumerate(words) if w in self.postings
                         for t, p in self.postings[w])
        found = []
        for (n, start), votes in sorted(agreed.items()):
            t = self.templates[n]
            if votes < self.needed[n]:
                continue
            if t.base:
                if start >= 0 and tuple(words[start:start + len(t.words)]) == t.words:
                    found.append((n, start, 1.0))
            elif all(_find(words, p, start - SLACK, start + len(t.words) + SLACK) for p in t.phrases):
                same = sum(0 <= start + k < len(words) and words[start + k] == w for k, w in enumerate(t.words))
                found.append((n, start, same / len(t.words)))
        return found


def scan_licences(docs: DataFrame, text: str = "text", counts: dict[bytes, int] | None = None,
                  n_docs: int | None = None) -> DataFrame:
    """``docs`` with the licences that each whole text names.

    Adds ``n_words``; ``places``, the word positions at which the phrases of
    :data:`PHRASES` start, in order; ``n_base``, how many there are, and
    ``first_word`` and ``last_word``, the least and the greatest (null without
    any); ``base_labels``, the labels of those phrases, and ``labels``, those
    of verified notices too (distinct, sorted, joined by commas); ``score``,
    the greatest share of a found template's words that stand in place (0
    without any). Null and empty texts have no words and no labels. Word
    rarity is taken over all of ``docs`` unless ``counts`` and ``n_docs``
    give it. Repeated rows get equal results.
    """
    if counts is None or n_docs is None:
        counts, n_docs = licence_word_counts(docs, text), docs.count()
    index = LicenceIndex(counts, n_docs)

    def scan(text: str | None) -> tuple:
        words = words_of(text)
        found = index.matches(words)
        base = [(start, index.templates[n].label) for n, start, _ in found if index.templates[n].base]
        places = sorted(start for start, _ in base)
        labels = {index.templates[n].label for n, _, _ in found}
        return (len(words), places, len(places), min(places, default=None), max(places, default=None),
                ",".join(sorted({label for _, label in base})), ",".join(sorted(labels)),
                max((share for _, _, share in found), default=0.0))

    return with_text_columns(docs, lambda: lambda texts: map(scan, texts), {
        "n_words": "long", "places": "array<long>", "n_base": "long", "first_word": "long",
        "last_word": "long", "base_labels": "string", "labels": "string", "score": "double"}, text)
