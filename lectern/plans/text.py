"""Word and keyword counts over subtitle text.

Lines are cleaned to ASCII letters and white space, lower-cased and split at single
spaces (see ``functions.text.keyword_tokens``). Keyword lists are small literal
parameters and are applied as a filter before aggregating. The stop list is a table:
tokens are first counted per word (partial aggregation shrinks the token stream to the
vocabulary), and only the per-word counts meet the stop list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import keyword_tokens
from ..operators.aggregate import count_rows
from ..operators.joins import broadcast_if_small
from ..operators.ranking import top_k

# Default keyword list of the keyword report.
DEFAULT_KEYWORDS = ("this", "running", "docker", "tame", "spring", "microservice")
REPORT_ROWS = 50


def word_counts(lines: DataFrame, text_col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Occurrences of every cleaned token, per word (and per ``keep`` columns)."""
    return (keyword_tokens(lines, text_col, tuple(keep))
            .groupBy(*keep, "word").agg(count_rows().alias("occurrences")))


def keyword_counts(lines: DataFrame, words: Sequence[str] = DEFAULT_KEYWORDS,
                   text_col: str = "value", limit: int | None = REPORT_ROWS) -> DataFrame:
    """Occurrences of the listed keywords, ordered by word (first ``limit`` rows)."""
    counts = (keyword_tokens(lines, text_col).where(F.col("word").isin(*words))
              .groupBy("word").agg(count_rows().alias("occurrences")))
    ordered = counts.orderBy("word")
    return ordered.limit(limit) if limit is not None else ordered


def keyword_counts_by_file(lines: DataFrame, words: Sequence[str] = DEFAULT_KEYWORDS,
                           text_col: str = "value", file_col: str = "doc_id") -> DataFrame:
    """Occurrences of the listed keywords per file."""
    return (keyword_tokens(lines, text_col, (file_col,)).where(F.col("word").isin(*words))
            .groupBy(file_col, "word").agg(count_rows().alias("occurrences")))


def listed_word_counts(lines: DataFrame, word_list: DataFrame, mode: str = "keep",
                       text_col: str = "value") -> DataFrame:
    """Token counts restricted to (``keep``) or excluding (``drop``) the words of a
    one-column ``word`` table; the two modes split the token count exactly.

    Tokens are counted per word first; the word list then meets only the per-word
    counts, through a left join that the optimizer does not move below the
    aggregation, so a word list too large to broadcast shuffles the vocabulary, not
    every token.
    """
    if mode not in ("keep", "drop"):
        raise ValueError(f"mode must be 'keep' or 'drop', not {mode!r}")
    return _by_list(word_counts(lines, text_col), word_list, mode)


def _by_list(counts: DataFrame, word_list: DataFrame, mode: str) -> DataFrame:
    """Rows of ``counts``, one per word, that are (``keep``) or are not (``drop``) listed."""
    listed = broadcast_if_small(word_list.select("word").distinct().withColumn("_listed", F.lit(True)))
    marked = counts.join(listed, "word", "left")
    test = F.col("_listed").isNotNull() if mode == "keep" else F.col("_listed").isNull()
    return marked.where(test).drop("_listed")


def content_word_counts(lines: DataFrame, boring_words: DataFrame,
                        text_col: str = "value") -> DataFrame:
    """Occurrences of every token that is not exactly a stop-list word."""
    return listed_word_counts(lines, boring_words, "drop", text_col)


def rare_words(lines: DataFrame, boring_words: DataFrame, k: int = REPORT_ROWS) -> DataFrame:
    """The ``k`` rarest content words, rarest first, ties by word."""
    return top_k(content_word_counts(lines, boring_words),
                 [F.col("occurrences").asc(), F.col("word").asc()], k)


def top_content_words(lines: DataFrame, boring_words: DataFrame,
                      k: int = REPORT_ROWS) -> DataFrame:
    """The ``k`` most frequent content words, ties by word."""
    return top_k(content_word_counts(lines, boring_words),
                 [F.col("occurrences").desc(), F.col("word").asc()], k)


def stop_word_counts(lines: DataFrame, boring_words: DataFrame, k: int = REPORT_ROWS) -> DataFrame:
    """The ``k`` rarest stop-list words that occur in the text, rarest first, ties by word:
    how often the listed words are actually used."""
    return top_k(listed_word_counts(lines, boring_words, "keep"),
                 [F.col("occurrences").asc(), F.col("word").asc()], k)


def subtitle_search_index(lines: DataFrame, boring_words: DataFrame) -> DataFrame:
    """Per content word and file: occurrences, files with the word, and the word's weight.

    The weight is the number of occurrences times ln(files / files with the word). The stop
    list meets one row per word; what is left of the vocabulary then meets the counts.
    """
    counts = word_counts(lines, keep=("doc_id",))
    spread = _by_list(counts.groupBy("word").agg(count_rows().alias("files_with_word")), boring_words, "drop")
    files = lines.agg(F.countDistinct("doc_id").alias("files")).scalar()
    return counts.join(broadcast_if_small(spread), "word").select(
        "word", "doc_id", "occurrences", "files_with_word",
        (F.col("occurrences") * F.log(files / F.col("files_with_word"))).alias("weight"))
