"""Price-export documents: build, parse, choose the current one, apply and verify.

A document carries an identity (``wkb``, ``wks``, ``tbl``, ``created``) and
five sections (``equity``, ``short_calls``, ``short_puts``, ``long_calls``,
``long_puts``), each with its sheet symbol column, target column, the
successful prices as ``(symbol, price)`` and a row-level summary. Prices match
positions on the raw symbol text, exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradebook.operators.summaries import EXPORT_SECTIONS

_SECTION_TYPE = ("struct<symbol_column:string,target_column:string,"
                 "prices:array<struct<symbol:string,price:double>>,"
                 "summary:struct<total:bigint,succeeded:bigint,failed:bigint,"
                 "failed_symbols:array<string>>>")
PAYLOAD_SCHEMA = ("struct<identity:struct<wkb:string,wks:string,tbl:string,created:string>,"
                  + ",".join(f"{name}:{_SECTION_TYPE}" for _, name, *_ in EXPORT_SECTIONS) + ">")


def parse_exports(exports: DataFrame, *, dedupe: bool = True) -> DataFrame:
    """Exact repeats collapsed, the payload parsed, ``usable`` and ``created_at`` added.

    A payload is usable when it parses as one JSON document with an identity
    object and all five sections; ``created`` is read as a local timestamp.
    """
    # The reader stops at the end of a value and would not see text after it.
    # No such text fits behind the payload both in an array and in an object.
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    listed = F.from_json(F.concat(F.lit("["), "payload", F.lit("]")), f"array<{PAYLOAD_SCHEMA}>", strict)
    named = F.from_json(F.concat(F.lit('{"d":'), "payload", F.lit("}")), "struct<d: struct<identity: string>>", strict)
    doc = F.when((F.size(listed) == 1) & named["d"].isNotNull(), F.get(listed, 0))
    parsed = (exports.dropDuplicates(["export_id"]) if dedupe else exports).withColumn("doc", doc)
    usable = F.col("doc.identity").isNotNull()
    for _, name, *_ in EXPORT_SECTIONS:
        usable = usable & F.col(f"doc.{name}").isNotNull()
    return parsed.withColumns({
        "usable": F.coalesce(usable, F.lit(False)),
        "created_at": F.col("created").try_cast("timestamp_ntz"),
    })


def unusable_exports(exports: DataFrame) -> DataFrame:
    """Exports whose payload cannot be used, for quarantine and reports."""
    return (parse_exports(exports).where(~F.col("usable"))
            .select("export_id", "book", "created", F.lit("unparseable_payload").alias("reason")))


def latest_exports(exports: DataFrame) -> DataFrame:
    """Per book, the current usable export (greatest created, then export_id)."""
    parsed = parse_exports(exports)
    per_book = (parsed.groupBy("book")
                .agg(F.max(F.when(F.col("usable"), F.struct("created_at", "export_id"))).alias("w"),
                     F.count_distinct(F.when(F.col("usable"), F.col("export_id"))).alias("versions"),
                     F.count_distinct(F.when(~F.col("usable"), F.col("export_id"))).alias("unusable")))
    return (per_book.where(F.col("w").isNotNull())
            .select("book", F.col("w.export_id").alias("export_id"),
                    F.col("w.created_at").alias("created"), "versions", "unusable"))


def price_entries(parsed: DataFrame) -> DataFrame:
    """One row per price entry of usable documents, with its list position."""
    sections = F.array(*[F.struct(F.lit(name).alias("section"),
                                  F.col(f"doc.{name}.prices").alias("prices"))
                         for _, name, *_ in EXPORT_SECTIONS])
    per_section = (parsed.where(F.col("usable"))
                   .select("export_id", "book", F.inline(sections)))
    return (per_section.select("export_id", "book", "section",
                               F.posexplode("prices").alias("ordinal", "entry"))
            .select("export_id", "book", "section", F.col("ordinal").cast("int").alias("ordinal"),
                    F.col("entry.symbol").alias("symbol"), F.col("entry.price").alias("price")))


def export_price_entries(exports: DataFrame) -> DataFrame:
    """Price entries of every usable export document."""
    return price_entries(parse_exports(exports))


def current_prices(exports: DataFrame) -> DataFrame:
    """Each book's current prices: (book, section, symbol, price), first entry per symbol."""
    # The parsed document itself is reduced per book, so that no payload is parsed twice.
    newest = (parse_exports(exports, dedupe=False).where(F.col("usable")).groupBy("book")
              .agg(F.max(F.struct("created_at", "export_id", "doc")).alias("d")))
    entries = price_entries(newest.select("book", "d.export_id", "d.doc", F.lit(True).alias("usable")))
    first = (entries.groupBy("book", "section", "symbol")
             .agg(F.min(F.struct("ordinal", "price")).alias("e")))
    return first.select("book", "section", "symbol", F.col("e.price").alias("price"))


def _position_cells(positions: DataFrame, layout: list[tuple] = EXPORT_SECTIONS) -> DataFrame:
    """Positions unpivoted to (row_id, book, section, symbol, stored) per export section."""
    cells = F.array(*[F.struct(F.lit(name).alias("section"), F.col(sym).alias("symbol"),
                               F.col(tgt).alias("stored"))
                      for s, name, _, _, sym, tgt in layout])
    return (positions.select("row_id", "book", F.inline(cells))
            .where(F.col("symbol").isNotNull()))


def new_prices(positions: DataFrame, prices: DataFrame, layout: list[tuple] = EXPORT_SECTIONS) -> DataFrame:
    """The price that each target column of a position takes, for positions that take any.

    ``prices`` is (book, section, symbol, price) with one price per key. The
    positions are unpivoted once, joined once on (book, section, symbol) and
    the hits pivoted back per row, instead of one join per section.
    """
    return (_position_cells(positions, layout)
            .join(prices.where(F.col("price").isNotNull()), ["book", "section", "symbol"])
            .groupBy("row_id")
            .agg(*[F.max(F.when(F.col("section") == name, F.col("price"))).alias(f"new_{target}")
                   for _, name, _, _, _, target in layout]))


def write_prices(positions: DataFrame, found: DataFrame, layout: list[tuple] = EXPORT_SECTIONS) -> DataFrame:
    """Positions with the prices of :func:`new_prices` written in; untouched cells keep values."""
    updates = {target: F.coalesce(F.col(f"new_{target}"), F.col(target)) for *_, target in layout}
    return positions.join(found, "row_id", "left").withColumns(updates).select(*positions.columns)


def apply_prices(positions: DataFrame, prices: DataFrame,
                 layout: list[tuple] = EXPORT_SECTIONS) -> DataFrame:
    """Write each book's prices into the target columns; untouched cells keep values."""
    return write_prices(positions, new_prices(positions, prices, layout), layout)


def apply_exported_prices(positions: DataFrame, exports: DataFrame,
                          layout: list[tuple] = EXPORT_SECTIONS) -> DataFrame:
    """Positions with each book's current exported prices written in."""
    return apply_prices(positions, current_prices(exports), layout)


def _status(stored: Column, expected: Column, tolerance: float) -> Column:
    return (F.when(stored.isNull() & expected.isNull(), "ok")
            .when(F.isnan(stored), "not_comparable")
            .when(stored.isNull(), "missing")
            .when(expected.isNull(), "mismatch")
            .when(F.abs(stored - expected) <= F.lit(tolerance), "ok")
            .otherwise("mismatch"))


def verify_price_writes(positions: DataFrame, exports: DataFrame, *,
                        tolerance: float = 0.001,
                        layout: list[tuple] = EXPORT_SECTIONS) -> DataFrame:
    """Classify every expected price against the stored cell.

    ``positions`` must be the stored table read back as is (NaN kept), since
    NaN is its own outcome: not comparable.
    """
    expected = current_prices(exports).withColumnRenamed("price", "expected")
    matched = _position_cells(positions, layout).join(expected, ["book", "section", "symbol"])
    return matched.select("row_id", "section", "symbol", "stored", "expected",
                          _status(F.col("stored"), F.col("expected"), tolerance).alias("status"))


def export_documents(sections: DataFrame, created: str, *, wkb: Column | None = None,
                     wks: str = "Snapshot", tbl: str = "tblSnapshot") -> DataFrame:
    """One JSON document per book from its five section rows.

    ``sections`` is the output of ``summaries.section_counts``. The workbook
    name defaults to the book's own name (``BK03-00017`` -> ``Book03_00017.xlsm``).
    """
    if wkb is None:
        wkb = F.concat(F.regexp_replace(F.regexp_replace("book", "^BK", "Book"), "-", "_"),
                       F.lit(".xlsm"))
    section_doc = F.struct(
        "symbol_column", "target_column", "prices",
        F.struct("total", "succeeded", "failed", "failed_symbols").alias("summary"))
    per_book = (sections.groupBy("book")
                .agg(*[F.first(F.when(F.col("export_section") == name, section_doc), ignorenulls=True).alias(name)
                       for _, name, *_ in EXPORT_SECTIONS]))
    identity = F.struct(wkb.alias("wkb"), F.lit(wks).alias("wks"), F.lit(tbl).alias("tbl"),
                        F.lit(created).alias("created"))
    doc = F.struct(identity.alias("identity"), *[F.col(name) for _, name, *_ in EXPORT_SECTIONS])
    return per_book.select("book", F.to_json(doc).alias("value"))


# Reference SQL (DuckDB) for the jobs above.

_PARSED_CTE = """
ex AS (SELECT DISTINCT export_id, book, created, payload FROM price_exports),
p AS (
  SELECT *, COALESCE(CASE WHEN json_valid(payload) THEN
              json_type(payload, '$.identity') = 'OBJECT'
              AND json_type(payload, '$.equity') = 'OBJECT'
              AND json_type(payload, '$.short_calls') = 'OBJECT'
              AND json_type(payload, '$.short_puts') = 'OBJECT'
              AND json_type(payload, '$.long_calls') = 'OBJECT'
              AND json_type(payload, '$.long_puts') = 'OBJECT' END, false) AS usable,
         TRY_CAST(created AS TIMESTAMP) AS created_at
  FROM ex),
latest AS (
  SELECT book, arg_max(export_id, (created_at, export_id)) AS export_id,
         arg_max(created_at, (created_at, export_id)) AS created,
         count(DISTINCT export_id) AS versions
  FROM p WHERE usable GROUP BY book),
secs AS (SELECT * FROM (VALUES ('equity'), ('short_calls'), ('short_puts'), ('long_calls'),
                               ('long_puts')) t(section)),
sp AS (
  SELECT p.export_id, p.book, s.section,
         json_extract(p.payload, '$.' || s.section || '.prices') AS prices
  FROM p, secs s WHERE p.usable),
entries AS (
  SELECT export_id, book, section, i::INTEGER AS ordinal,
         json_extract_string(prices, '$[' || i || '].symbol') AS symbol,
         TRY_CAST(json_extract(prices, '$[' || i || '].price') AS DOUBLE) AS price
  FROM (SELECT *, unnest(range(COALESCE(json_array_length(prices), 0)::BIGINT)) AS i FROM sp)),
current_ AS (
  SELECT e.book, e.section, e.symbol, arg_min(e.price, e.ordinal) AS price
  FROM entries e JOIN latest l USING (export_id)
  GROUP BY e.book, e.section, e.symbol),
cells AS (
  SELECT row_id, book, 'equity' AS section, symbol, last_price AS stored FROM positions
  UNION ALL SELECT row_id, book, 'short_calls', sc_symbol, sc_current_ask FROM positions
  UNION ALL SELECT row_id, book, 'short_puts', sp_symbol, sp_current_ask FROM positions
  UNION ALL SELECT row_id, book, 'long_calls', lc_symbol, lc_contract_value FROM positions
  UNION ALL SELECT row_id, book, 'long_puts', lp_symbol, lp_contract_value FROM positions)
"""

LATEST_EXPORTS_SQL = f"""
WITH {_PARSED_CTE},
unusable AS (SELECT book, count(DISTINCT export_id) AS n FROM p WHERE NOT usable GROUP BY book)
SELECT l.book, l.export_id, l.created, l.versions, COALESCE(u.n, 0) AS unusable
FROM latest l LEFT JOIN unusable u USING (book)
"""

EXPORT_PRICE_ENTRIES_SQL = f"""
WITH {_PARSED_CTE}
SELECT export_id, book, section, ordinal, symbol, price FROM entries
"""

_APPLIED_CTE = _PARSED_CTE + """,
hits AS (
  SELECT c.row_id, c.section, c.price FROM (
    SELECT cells.row_id, cells.section, cur.price
    FROM cells JOIN current_ cur
      ON cur.book = cells.book AND cur.section = cells.section AND cur.symbol = cells.symbol
    WHERE cur.price IS NOT NULL) c),
wide AS (
  SELECT row_id,
         max(price) FILTER (WHERE section = 'equity') AS n_eq,
         max(price) FILTER (WHERE section = 'short_calls') AS n_sc,
         max(price) FILTER (WHERE section = 'short_puts') AS n_sp,
         max(price) FILTER (WHERE section = 'long_calls') AS n_lc,
         max(price) FILTER (WHERE section = 'long_puts') AS n_lp
  FROM hits GROUP BY row_id)
"""

APPLY_EXPORTED_PRICES_SQL = f"""
WITH {_APPLIED_CTE}
SELECT p.row_id, p.book, COALESCE(w.n_eq, p.last_price) AS last_price,
       COALESCE(w.n_sc, p.sc_current_ask) AS sc_current_ask,
       COALESCE(w.n_sp, p.sp_current_ask) AS sp_current_ask,
       COALESCE(w.n_lc, p.lc_contract_value) AS lc_contract_value,
       COALESCE(w.n_lp, p.lp_contract_value) AS lp_contract_value
FROM positions p LEFT JOIN wide w USING (row_id)
"""

VERIFY_PRICE_WRITES_SQL = f"""
WITH {_PARSED_CTE}
SELECT c.row_id, c.section, c.symbol, c.stored, cur.price AS expected,
       CASE WHEN c.stored IS NULL AND cur.price IS NULL THEN 'ok'
            WHEN (CAST(c.stored AS VARCHAR) LIKE '%nan') THEN 'not_comparable'
            WHEN c.stored IS NULL THEN 'missing'
            WHEN cur.price IS NULL THEN 'mismatch'
            WHEN abs(c.stored - cur.price) <= 0.001 THEN 'ok'
            ELSE 'mismatch' END AS status
FROM cells c JOIN current_ cur
  ON cur.book = c.book AND cur.section = c.section AND cur.symbol = c.symbol
"""
