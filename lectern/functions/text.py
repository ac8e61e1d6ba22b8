"""Text expressions: log level prefixes and the keyword tokenizer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Everything except ASCII letters and the \s white space characters is deleted.
_NOT_LETTER_OR_SPACE = r"[^a-zA-Z \t\n\x0B\f\r]"
_HAS_NON_SPACE = r"[^ \t\n\x0B\f\r]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def level_prefix(value: Column | str, separator: str = ",") -> Column:
    """Text before the first ``separator``, or the whole line; case and spaces kept."""
    return F.substring_index(_col(value), separator, 1)


def letters_only(value: Column | str) -> Column:
    """Delete all but ASCII letters and white space, then lower-case.

    Accented letters, digits, apostrophes and hyphens vanish ("isn't" -> "isnt").
    """
    return F.lower(F.regexp_replace(_col(value), _NOT_LETTER_OR_SPACE, ""))


def space_tokens(value: Column | str) -> Column:
    """Array of tokens split at every single space; empty tokens are kept."""
    return F.split(_col(value), " ", -1)


def is_blank(token: Column | str) -> Column:
    """True when the token holds no character other than white space."""
    return ~_col(token).rlike(_HAS_NON_SPACE)


def keyword_tokens(lines: DataFrame, text_col: str = "value",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per cleaned word token of the non-null lines, in a column ``word``.

    Lines are cleaned with :func:`letters_only`, split at single spaces, and tokens with
    no non-space character are dropped; nothing else is trimmed. ``keep`` names input
    columns carried along (such as a file id).
    """
    return (lines.where(F.col(text_col).isNotNull())
            .select(*keep, F.explode(space_tokens(letters_only(text_col))).alias("word"))
            .where(~is_blank("word")))
