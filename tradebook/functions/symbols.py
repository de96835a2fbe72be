"""Grammars of position symbols and option (OCC) symbols as column expressions.

Position symbols name a stock and, after the first ``_``, a campaign of the
ledger: ``QX`` (latest campaign), ``ABC_20`` (campaign 20), ``ABC_4.2``
(campaign 4, tranche 2). Option symbols follow the public OCC layout: a root
of one upper-case letter and up to five upper-case letters or digits, optional
padding spaces, the expiry as ``yymmdd`` (20yy), ``C`` or ``P`` and the strike
in thousandths as eight digits, e.g. ``AAPL250117C00150000``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradebook.functions.columns import col_, strip_ws

# Root, optional padding spaces, yymmdd, call/put flag, strike in 1/1000.
OCC_PATTERN = r"^([A-Z][A-Z0-9]{0,5}) *([0-9]{6})([CP])([0-9]{8})\z"
# A campaign id: one or more ASCII digits and nothing else.
DIGITS_PATTERN = r"^[0-9]+\z"


def ticker_of(symbol: str | Column) -> Column:
    """Text before the first '_' (the whole symbol without one; null stays null)."""
    return F.substring_index(col_(symbol), "_", 1)


def suffix_of(symbol: str | Column) -> Column:
    """Text after the first '_', null when the symbol has none."""
    return F.get(F.split(col_(symbol), "_", 2), 1)


def suffix_id_of(suffix: Column) -> Column:
    """The campaign id before the first '.', or null unless it is plain digits."""
    head = F.substring_index(suffix, ".", 1)
    return F.when(head.rlike(DIGITS_PATTERN), head.try_cast("int"))


def decode_position_symbol(symbol: str | Column) -> dict[str, Column]:
    """ticker, suffix, suffix_id, has_tranches and bad_suffix of a position symbol.

    A suffix whose id part is not plain digits, or is zero, is bad; a bad
    suffix is never replaced by the latest campaign. No trimming happens, so
    ``ABC_5 `` has a bad suffix.
    """
    symbol = col_(symbol)
    suffix = suffix_of(symbol)
    suffix_id = suffix_id_of(suffix)
    return {
        "ticker": ticker_of(symbol),
        "suffix": suffix,
        "suffix_id": suffix_id,
        "has_tranches": F.coalesce(suffix.contains("."), F.lit(False)),
        "bad_suffix": F.coalesce(suffix.isNotNull() & (suffix_id.isNull() | (suffix_id == 0)),
                                 F.lit(False)),
    }


def decode_occ(symbol: str | Column) -> dict[str, Column]:
    """Decode option symbol text into contract fields.

    The text is stripped of outer whitespace first. ``valid`` is false for
    anything that does not match the grammar or names an impossible date; the
    other fields are then null. ``occ`` is the canonical form without padding.
    """
    stripped = strip_ws(symbol)
    ok = stripped.rlike(OCC_PATTERN)
    root = F.regexp_extract(stripped, OCC_PATTERN, 1)
    yymmdd = F.regexp_extract(stripped, OCC_PATTERN, 2)
    flag = F.regexp_extract(stripped, OCC_PATTERN, 3)
    digits = F.regexp_extract(stripped, OCC_PATTERN, 4)
    expiry = F.try_to_timestamp(F.concat(F.lit("20"), yymmdd), F.lit("yyyyMMdd")).cast("date")
    valid = F.coalesce(ok & expiry.isNotNull(), F.lit(False))
    strike = (digits.cast("decimal(18,4)") / F.lit(1000)).cast("decimal(18,4)")
    return {
        "valid": valid,
        "underlying": F.when(valid, root),
        "expiry": F.when(valid, expiry),
        "call_put": F.when(valid, flag),
        "strike": F.when(valid, strike),
        "occ": F.when(valid, F.concat(root, yymmdd, flag, digits)),
    }
