"""Column cleaning and selection over whole frames.

These are the small, generic steps the analyses share: scrubbing line breaks
from every text column before a CSV is written, choosing and renaming columns
by prefix, mapping codes to labels, filling nulls by column type and dropping
empty rows. Each is a single projection or filter, so it fuses into the
neighbouring whole-stage code and never adds a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.exprs import scrub_newlines

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def scrub_text_columns(df: DataFrame) -> DataFrame:
    """Every string column with line breaks replaced by spaces; others unchanged."""
    texts = set(string_columns(df))
    return df.select(*[scrub_newlines(c).alias(c) if c in texts else F.col(c) for c in df.columns])


def columns_with_prefix(df: DataFrame, prefix: str) -> list[str]:
    """Names that start with ``prefix`` exactly (not any of several prefixes)."""
    return [c for c in df.columns if c.startswith(prefix)]


def columns_containing(df: DataFrame, text: str) -> list[str]:
    return [c for c in df.columns if text in c]


def add_prefix(df: DataFrame, cols: list[str], prefix: str) -> DataFrame:
    """Rename ``cols`` to ``prefix + name``; other columns keep their names."""
    chosen = set(cols)
    return df.toDF(*[f"{prefix}{c}" if c in chosen else c for c in df.columns])


def strip_prefix(df: DataFrame, prefix: str) -> DataFrame:
    """Remove ``prefix`` from the names that carry it."""
    return df.toDF(*[c[len(prefix):] if c.startswith(prefix) else c for c in df.columns])


def map_values(col: str | Column, mapping: dict, default=None) -> Column:
    """Look a value up in ``mapping``; values not in it give ``default`` (null).

    A null key cannot be a map key, so a ``None`` entry of ``mapping`` is
    applied to null values explicitly.
    """
    c = F.col(col) if isinstance(col, str) else col
    pairs = [(k, v) for k, v in mapping.items() if k is not None]
    looked = F.create_map(*[F.lit(x) for kv in pairs for x in kv])[c] if pairs else F.lit(None)
    if default is not None:
        looked = F.coalesce(looked, F.lit(default))
    if None in mapping:
        looked = F.when(c.isNull(), F.lit(mapping[None])).otherwise(looked)
    return looked


def replace_value(col: str | Column, old, new) -> Column:
    """``new`` where the value equals ``old``, the value itself elsewhere."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == F.lit(old), F.lit(new)).otherwise(c)


def fill_nulls(df: DataFrame, number=0, text: str | None = None,
               subset: list[str] | None = None) -> DataFrame:
    """Nulls of numeric columns as ``number`` and, when given, of text
    columns as ``text``; a number is never written into a text column or
    the other way round, so every column keeps one type."""
    cols = subset or df.columns
    nums = [c for c in numeric_columns(df) if c in cols]
    out = df.fillna(number, subset=nums) if nums and number is not None else df
    if text is not None:
        texts = [c for c in string_columns(df) if c in cols]
        if texts:
            out = out.fillna(text, subset=texts)
    return out


def drop_empty_rows(df: DataFrame, how: str = "all", subset: list[str] | None = None) -> DataFrame:
    """Drop rows whose chosen columns are all null (``how='all'``) or any null."""
    return df.dropna(how=how, subset=subset)


def present(col: str | Column) -> Column:
    """True when the value is neither null nor NaN (a value equal to itself)."""
    c = F.col(col) if isinstance(col, str) else col
    number = F.typeof(c).isin("float", "double")  # only these can hold NaN
    return c.isNotNull() & ~(number & (c.cast("string") == "NaN"))


def to_number(col: str | Column, dtype: str = "double") -> Column:
    """Text to a number; text that is not a number becomes null instead of failing."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string").try_cast(dtype)
