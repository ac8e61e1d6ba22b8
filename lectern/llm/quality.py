"""Quality rules for documents: a table of thresholds compiled into Spark expressions.

Every measure is a built-in Spark function of the whole text, so a document is judged in
one pass over its row, inside the JVM and without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

# Very common words of English, German, French and Spanish.
STOP_WORDS = """
the of and to in is that for with was
der die das und ist nicht den von mit zu
le la les des et est que un une dans
el los las de que y en por una con
""".split()
# The codes of these languages; texts in others need no stop words.
STOP_WORD_LANGUAGES = "en eng de deu ger fr fra fre es spa".split()

# (rule, measure, lowest, highest): a document passes if every measure lies in its range.
RULES = (
    ("long enough", "n_words", 20, None),
    ("few words in repeated passages", "100 * try_divide(n_repeat_words, n_words)", None, 30),
    ("usual word length", "try_divide(word_chars, n_words)", 2, 14),
    ("few symbols", "try_divide(n_symbols, n_words)", None, 0.1),
    ("few exclamation marks", "try_divide(n_exclamations, n_words)", None, 0.1),
    ("has stop words", "if(has_stop_list, try_divide(n_stop_words, n_words), 1)", 0.04, None),
    ("few repeated lines", "try_divide(n_dup_lines, n_lines)", None, 0.3),
    ("few cut-off lines", "try_divide(n_cut_lines, n_lines)", None, 0.3),
)
BASE_RULES = 2


def passes(rules: tuple = RULES) -> Column:
    """One boolean expression for all rules; a measure that is null fails."""
    tests = [F.expr(measure).between(F.lit(float("-inf") if low is None else low),
                                     F.lit(float("inf") if high is None else high))
             for _, measure, low, high in rules]
    return F.coalesce(reduce(Column.__and__, tests), F.lit(False))


def _removed(text: Column, chars: str) -> Column:
    """How many of the given characters a text has."""
    return (F.length(text) - F.length(F.translate(text, chars, ""))).cast("long")


def judge_documents(docs: DataFrame, rules: tuple = RULES, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Measure and judge every text of ``docs`` (doc_id, text).

    Returns the columns named in ``carry``, then n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, and the other measures. ``base_failed`` is true for texts of fewer
    than 20 words or with over 30 % of words in 8-word windows found twice or more. Null
    and empty texts have no words and fail. Each row is judged alone, so repeated rows and
    repeated or null doc_ids do no harm. Where there is a column ``lang``, texts in a language
    without a stop list need no stop words; other columns are ignored.
    """
    language = F.lower(F.regexp_extract("lang", "^[A-Za-z]*", 0)) if "lang" in docs.columns else F.lit("")
    text = F.coalesce("text", F.lit(""))
    steps = docs.select(F.struct(*carry).alias("row"), text.alias("text"),
                        F.coalesce(language.isin("", *STOP_WORD_LANGUAGES), F.lit(True)).alias("has_stop_list")).select(
        "row", "text", "has_stop_list", F.filter(F.split("text", GAP), lambda w: w != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda x: F.trim(F.translate(x, "\t\r\x0b\x0c", "")) != "").alias("lines"))
    # A window's hash is made of those of its halves, which start with single words.
    steps = steps.withColumn("windows", F.transform("words", lambda w: F.xxhash64(w)))
    size = 1
    while size < REPEAT_WINDOW:
        steps = steps.withColumn("windows", F.zip_with(
            "windows", F.slice("windows", size + 1, F.size("windows")), lambda a, b: F.xxhash64(a, b)))
        size *= 2
    steps = steps.withColumn("windows", F.slice(
        "windows", 1, F.greatest(F.size("windows") - (REPEAT_WINDOW - 1), F.lit(0))))
    # Few texts repeat a window; theirs are sorted with their places, so equal ones become neighbours.
    steps = steps.withColumn("places", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("hash"), i.alias("at"))))))
    twice = F.filter("places", lambda w, i: (w["hash"] == F.get("places", i - 1)["hash"])
                     | (w["hash"] == F.get("places", i + 1)["hash"]))
    repeated = F.coalesce(F.array_distinct(F.flatten(F.transform(
        twice, lambda w: F.sequence(w["at"], w["at"] + (REPEAT_WINDOW - 1))))), F.array())
    measured = steps.select(
        "row", "has_stop_list",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _removed(F.col("text"), SYMBOLS).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(repeated).cast("long").alias("n_repeat_words"),
        _removed(F.col("text"), "!").alias("n_exclamations"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size(F.filter("lines", lambda x: F.rtrim(x).endswith("...") | F.rtrim(x).endswith("…")))
        .cast("long").alias("n_cut_lines"),
        F.monotonically_increasing_id().alias("place"))
    # Reading ``place`` keeps a later filter on the verdict above the measures. Moved below,
    # it would compute them anew for every rule.
    once = F.col("place") >= 0
    return measured.select(
        "row.*", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(rules[:BASE_RULES]) & once).alias("base_failed"), (passes(rules) & once).alias("kept"),
        "n_exclamations", "n_stop_words", "n_lines", "n_cut_lines")
