"""Joins against lookup tables whose size is checked before they are broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Largest lookup side that is broadcast to every task: at most this many rows and this
# many bytes of column data (text by its UTF-8 length, other values at 8 bytes).
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def _value_bytes(df: DataFrame):
    sizes = [F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)) if isinstance(f.dataType, StringType)
             else F.lit(8) for f in df.schema.fields]
    total = sizes[0]
    for size in sizes[1:]:
        total = total + size
    return total


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                       max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows and
    ``max_bytes`` bytes of data.

    The check is one small job over at most ``max_rows + 1`` rows. Larger sides are
    left to a shuffled join, where adaptive execution splits skewed keys.
    """
    rows, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(_value_bytes(df))).first()
    if rows <= max_rows and (size or 0) <= max_bytes:
        return F.broadcast(df)
    return df


def lookup_join(big: DataFrame, small: DataFrame, on: str | Sequence[str], how: str = "inner",
                max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join a large table to a lookup table, broadcasting the lookup when it is small."""
    return big.join(broadcast_if_small(small, max_rows), on, how)


def lookup_with_default(big: DataFrame, small: DataFrame, on: str, value: str,
                        default: str, upper: bool = True) -> DataFrame:
    """Left join that fills a missing looked-up value with ``default`` (optionally upper-cased)."""
    joined = big.join(small.select(on, value), on, "left")
    filled = F.coalesce(F.col(value), F.lit(default))
    return joined.withColumn(value, F.upper(filled) if upper else filled)


def keep_listed(df: DataFrame, words: DataFrame, on: str = "word") -> DataFrame:
    """Rows whose ``on`` value occurs in the word list (a semi join)."""
    return df.join(broadcast_if_small(words.select(on).distinct()), on, "left_semi")


def drop_listed(df: DataFrame, words: DataFrame, on: str = "word") -> DataFrame:
    """Rows whose ``on`` value does not occur in the word list (an anti join)."""
    return df.join(broadcast_if_small(words.select(on).distinct()), on, "left_anti")
