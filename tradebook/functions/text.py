"""Free-text parsing of ledger entries as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradebook.functions.columns import col_

# The last whitespace-separated token that is a plain decimal number: optional
# sign, digits, optional point followed by digits. The greedy prefix makes the
# match land on the last such token; DOTALL lets memos span lines.
LAST_NUMBER_PATTERN = r"(?s)^(?:.*\s)?([+-]?[0-9]+(?:\.[0-9]+)?)(?:\s.*)?$"


def premium_of(entry_trade: str | Column) -> Column:
    """Entry premium as ``decimal(18,4)``: the last number token, else 0.

    ``STO 2 Jun-19 $115.00 C @ N/A`` gives 2 (the quantity): ``$115.00`` and
    ``N/A`` are not plain numbers. Python-only forms such as ``nan``, ``inf``
    and ``1_000`` are not numbers either.
    """
    text = col_(entry_trade)
    token = F.regexp_extract(text, LAST_NUMBER_PATTERN, 1)
    value = F.when(token != "", token.try_cast("decimal(18,4)"))
    return F.coalesce(value, F.lit(0).cast("decimal(18,4)"))
