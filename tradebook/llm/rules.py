"""Quality rules whose thresholds follow each language and source.

What is normal differs between sources: code is full of punctuation, verse
repeats its words, German ones are long. Instead of one cutoff for all, quantile
sketches of every measure are kept for each language and source, and a document
fails a measure only where it lies far outside what its own group usually shows.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradebook.llm.texts import free_name, with_text_columns

# Characters that part words, and those that count as symbols.
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
# Words in a window whose repetition counts.
WINDOW = 5
# Words in a block within which close repeats count; longer texts repeat more words
# anyway, blocks of one length don't.
BLOCK = 50
# Limits that hold everywhere: fewest words, and greatest percentage of repeated words.
MIN_WORDS = 10
MAX_REPEATED = 20

# A group's quantiles are averaged with those of its language, which count as so many
# documents; a language's likewise with those of all.
PRIOR_ROWS = 100
# Rows of thresholds up to which they are sent to every worker (about 10 MB).
BROADCAST_ROWS = 50_000


class Measure(NamedTuple):
    """A share or length per document; ``least`` is how far above the usual value every document may lie.

    Both are SQL on the document's counts. ``least`` matters only in groups whose
    documents hardly differ.
    """

    name: str
    value: str
    least: str


MEASURES = [
    Measure("marks", "n_marks / word_chars", "0.01 + 1 / n_words"),
    Measure("close_repeats", "n_close_repeats / n_words", "0.02"),
    Measure("word_length", "word_chars / n_words", "0.1"),
]
# The usual value of a group is its median; its spread is how far this low quantile lies below.
LOW = 0.1
# Spreads that a document may lie above the usual value. Averages over few words vary
# more, with the square root of their number.
REACH = "3 + 40 / sqrt(n_words)"

_COUNTS = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
           "n_repeat_words": "long", "n_marks": "long", "n_close_repeats": "long"}


def repeated_words(words: list) -> int:
    """Words that lie in a window of :data:`WINDOW` words found twice or more, first places included."""
    windows = list(zip(*(words[k:] for k in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    times, covered, end = Counter(windows), 0, 0
    for at, window in enumerate(windows):
        if times[window] > 1:
            covered += at + WINDOW - max(at, end)
            end = at + WINDOW
    return covered


def text_counts(text: str | None) -> tuple[int, ...]:
    """The counts of a text, in the order of the measured columns.

    Marks are characters of words that are neither letters nor digits; a close
    repeat is a word that stands earlier in the same block of :data:`BLOCK` words.
    """
    if not text:
        return (0,) * len(_COUNTS)
    words = text.encode("utf-8", "replace").split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    chars = len(text) - sum(map(text.count, SPACES))
    distinct = sum(len(set(words[at:at + BLOCK])) for at in range(0, len(words), BLOCK))
    return (len(words), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words), chars - sum(map(str.isalnum, text)), len(words) - distinct)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts of each whole text; a null text counts as empty."""
    return with_text_columns(docs, lambda: lambda texts: map(text_counts, texts), _COUNTS, text)


def _value(m: Measure) -> Column:
    top, bottom = m.value.split(" / ")
    return F.when(F.col(bottom) > 0, F.col(top) / F.col(bottom))


def thresholds(measured: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """What is usual in each language and source: ``usual_<name>`` and ``spread_<name>`` of every measure.

    Both come from the lower half of a group's values only: junk has high ones,
    so it can't lift a limit until it is half of the group. The more documents
    a group has, the less its language counts; no size changes a limit at once.
    While a small group differs from its language, its spread is the wider for it,
    so an unusual source isn't rejected for being small.
    Sketches are summed up in every task first, so a source with most of the
    rows costs no more than any other.
    """
    groups = (measured.groupBy(F.col(lang).alias("of_lang"), F.col(source).alias("of_source"))
              .agg(*[F.kll_sketch_agg_double(_value(m)).alias(m.name) for m in MEASURES]).checkpoint())
    merged = [F.kll_merge_agg_double(m.name).alias(m.name) for m in MEASURES]
    everywhere = groups.agg(*merged).first()
    languages = groups.groupBy(F.col("of_lang").alias("in_lang")).agg(*merged)
    both = groups.alias("g").join(languages.alias("l"), F.col("of_lang").eqNullSafe(F.col("in_lang")))

    def usual(m: Measure) -> list[Column]:
        middle = spread = None
        for sketch in (F.lit(everywhere[m.name]), F.col(f"l.{m.name}"), F.col(f"g.{m.name}")):
            n = F.kll_sketch_get_n_double(sketch)
            own, low = [F.kll_sketch_get_quantile_double(F.when(n > 0, sketch), F.lit(q)) for q in (0.5, LOW)]
            if middle is None:
                middle, spread = own, own - low
                continue
            weight = n / (n + PRIOR_ROWS)
            apart = weight * (1 - weight) * F.abs(own - middle)
            spread = F.coalesce(weight * (own - low) + (1 - weight) * spread + apart, spread)
            middle = F.coalesce(weight * own + (1 - weight) * middle, middle)
        return [middle.alias(f"usual_{m.name}"), spread.alias(f"spread_{m.name}")]

    return both.select("of_lang", "of_source", *[c for m in MEASURES for c in usual(m)]).checkpoint()


def judge(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``docs`` with the counts of each text, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than :data:`MIN_WORDS` words (null and
    empty ones too) or with more than :data:`MAX_REPEATED` percent repeated
    words. Of the others, ``kept`` are those within the thresholds of their
    language and source, which come from all of ``docs``; null is a language
    or source of its own. Repeated rows are judged alike, no row is lost, and
    input columns that have the name of a result are replaced.
    """
    measured = measure(docs, text)
    limits = thresholds(measure(docs.select(*dict.fromkeys([text, lang, source])), text), lang, source)
    names = {c: free_name(docs, c) for c in limits.columns}
    limits = limits.withColumnsRenamed(names)
    if limits.count() <= BROADCAST_ROWS:
        limits = F.broadcast(limits)
    base_failed = ((F.col("n_words") < MIN_WORDS)
                   | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")))
    within = F.lit(True)
    for m in MEASURES:
        usual, spread = F.col(names[f"usual_{m.name}"]), F.col(names[f"spread_{m.name}"])
        # Measured only where there are words, so the divisions by their number are safe.
        limit = F.when(F.col("n_words") > 0, usual + spread * F.expr(REACH) + F.expr(m.least))
        within &= F.coalesce(_value(m) <= limit, F.lit(True))
    judged = measured.join(limits, F.col(lang).eqNullSafe(F.col(names["of_lang"]))
                           & F.col(source).eqNullSafe(F.col(names["of_source"])), "left")
    return (judged.withColumn("base_failed", base_failed).withColumn("kept", ~F.col("base_failed") & within)
            .drop(*names.values()))
