"""Declared schemas of the book's tables and their readers.

Every reader enforces the declared schema (``spark.read.schema(...)``), so a
file with a drifted column type fails at read time instead of deep inside a
job, and the Parquet scan can prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

SCHEMAS: dict[str, str] = {
    # One row per snapshot row of a book: a stock plus up to four option legs.
    "positions": (
        "row_id long, book string, row_pos long, symbol string, holding string, "
        "last_price double, sc_symbol string, sc_exp_date date, sc_strike_price double, "
        "sc_qty int, sc_book_date date, sc_fill_date date, sc_book_price double, "
        "sc_fill_delta double, sc_current_ask double, sc_current_delta double, "
        "sc_buy_back_cutoff double, sc_dte int, sc_intrinsic_value double, "
        "sp_symbol string, sp_current_ask double, lc_symbol string, "
        "lc_contract_value double, lp_symbol string, lp_contract_value double, notes string"
    ),
    # One row per trade leg.
    "ledger": (
        "leg_id long, book string, row_pos long, symbol string, campaign_id int, "
        "leg_type string, is_closed string, exp_date date, strike_price double, qty int, "
        "entry_trade string, exit_trigger string, exit_trade string, "
        "exit_und_price double, exit_fill_time timestamp, guid_lookup string"
    ),
    # One row per stored quote snapshot of a ticker.
    "equity_quotes": (
        "quote_id long, ticker string, quoted_at timestamp, last_price double, "
        "last_price_alt double, regular_market_price double, current_price double, "
        "previous_close double, previous_close_alt double, currency string"
    ),
    # One row per fetched one-minute bar.
    "bars": (
        "bar_id long, ticker string, ts timestamp, open_price double, high_price double, "
        "low_price double, close_price double, volume long"
    ),
    # One row per contract line of a stored chain fetch.
    "option_chain": (
        "quote_row_id long, fetch_id long, fetched_at timestamp, underlying string, "
        "expiry date, call_put string, contract_symbol string, strike double, bid double, "
        "ask double, last_price double, volume long, open_interest long, "
        "implied_volatility double"
    ),
    # One row per manual or service edit of a position cell.
    "position_edits": (
        "edit_id long, book string, row_id long, row_pos long, column_name string, "
        "new_value string, edited_at timestamp, editor string"
    ),
    # One row per selected or hidden row range of a book's sheet.
    "sheet_state": (
        "state_id long, book string, kind string, start_pos long, end_pos long, "
        "captured_at timestamp"
    ),
    # One row per price-export document of a book.
    "price_exports": "export_id long, book string, created string, payload string",
    # One row per keyed patch of a position row; set_columns names the columns that it writes.
    "row_patches": (
        "patch_id long, row_id long, set_columns array<string>, holding string, last_price double, "
        "sc_exp_date date, sc_qty int, sc_current_ask double, notes string"
    ),
    # One row per row of a block to be written over a book's sheet.
    "sheet_patches": (
        "patch_row_id long, block_id long, book string, start_row long, patch_pos long, "
        "holding string, last_price double, sc_current_ask double, notes string"
    ),
    # One row per exchange holiday.
    "market_holidays": "day date, name string",
}

# Key columns a table row cannot do without, per table.
KEYS: dict[str, tuple[str, ...]] = {
    "positions": ("row_id", "book", "row_pos"),
    "ledger": ("leg_id", "book", "row_pos"),
}


_TYPES = {"long": LongType(), "int": IntegerType(), "double": DoubleType(),
          "string": StringType(), "date": DateType(), "timestamp": TimestampType(),
          "array<string>": ArrayType(StringType())}


def schema_of(name: str) -> StructType:
    """The declared schema of a table (flat ``name type`` lists, no session needed)."""
    fields = [c.split() for c in SCHEMAS[name].split(",")]
    return StructType([StructField(n, _TYPES[t]) for n, t in fields])


def table_path(data_dir: str, name: str) -> str:
    """Where a table lives in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; every other double passes unchanged."""
    return F.nanvl(c, F.lit(None).cast("double"))


def nan_free(df: DataFrame) -> DataFrame:
    """Turn NaN into null in every double column (nested fields untouched)."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, DoubleType)]
    if not doubles:
        return df
    return df.withColumns({c: nan_to_null(F.col(c)) for c in doubles})


def read_table(spark: SparkSession, data_dir: str, name: str, *,
               clean: bool = True) -> DataFrame:
    """Read one table of the book under its declared schema.

    With ``clean`` every double NaN is read as null, the convention all jobs
    rely on (a NaN is "missing", never "large").
    """
    df = spark.read.schema(schema_of(name)).parquet(table_path(data_dir, name))
    return nan_free(df) if clean else df


def read_path(spark: SparkSession, path: str, name: str, *, clean: bool = True) -> DataFrame:
    """Read a table of the book from an explicit file or folder."""
    df = spark.read.schema(schema_of(name)).parquet(path)
    return nan_free(df) if clean else df


def read_source(spark: SparkSession, source: str, name: str, *, fmt: str = "parquet",
                clean: bool = True) -> DataFrame:
    """Read a table of the book from Parquet, CSV (with a header), JSON or the catalog.

    Files are read under the declared schema; a catalog table (``fmt="table"``,
    ``source`` its name) is projected and cast to it, so a drifted column
    fails here rather than inside a job.
    """
    schema = schema_of(name)
    if fmt == "table":
        df = spark.table(source).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    elif fmt == "csv":
        df = spark.read.schema(schema).option("header", True).csv(source)
    elif fmt in ("parquet", "json", "orc"):
        df = spark.read.schema(schema).format(fmt).load(source)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return nan_free(df) if clean else df


def refresh(spark: SparkSession, source: str, *, fmt: str = "parquet") -> None:
    """Forget cached file listings and metadata so the next read sees new files."""
    if fmt == "table":
        spark.catalog.refreshTable(source)
    else:
        spark.catalog.refreshByPath(source)
