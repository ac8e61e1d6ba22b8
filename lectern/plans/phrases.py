"""Phrase search in subtitles by an index of word positions.

The words of a file are numbered through all its lines, so a phrase may run over line ends.
The index has a row for each word of the text, in order of words, so a search reads only the
row groups of the phrase's own words.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import letters_only
from ..operators.aggregate import count_rows

DEFAULT_PHRASES = ("docker container", "spring microservice", "the data", "this is")

_CUE = r"^([0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}) --> [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}\z"
# Lines numbered together; only one row per block is put in order for a whole file.
BLOCK_LINES = 1000


def phrase_index(lines: DataFrame) -> DataFrame:
    """(word, doc_id, position, line_no, cue_start) for every word of (doc_id, line_no, value).

    ``cue_start`` is the start time of the cue that the word belongs to, null before the first.
    """
    words = F.coalesce(F.regexp_extract_all(letters_only("value"), F.lit("([a-z]+)"), F.lit(1)), F.array().cast("array<string>"))
    cue = F.when(F.col("value").rlike(_CUE), F.regexp_extract("value", _CUE, 1))
    rows = lines.select("doc_id", "line_no", F.floor(F.col("line_no") / BLOCK_LINES).alias("block"), words.alias("words"), cue.alias("cue"))
    earlier = Window.partitionBy("doc_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rows.groupBy("doc_id", "block").agg(F.sum(F.size("words")).alias("n"), F.max_by("cue", F.when(F.col("cue").isNotNull(), F.col("line_no"))).alias("last_cue"))
              .select("doc_id", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("words_before"),
                      F.last("last_cue", ignorenulls=True).over(earlier).alias("cue_before")))
    above = Window.partitionBy("doc_id", "block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    placed = (rows.withColumns({"above": F.coalesce(F.sum(F.size("words")).over(above), F.lit(0)),
                                "cue_above": F.last("cue", ignorenulls=True).over(above)})
              .join(blocks, ["doc_id", "block"]))
    return (placed.select("doc_id", "line_no", (F.col("words_before") + F.col("above")).alias("first"),
                          F.coalesce("cue_above", "cue_before").alias("cue_start"), F.posexplode("words").alias("at", "word"))
            .select("word", "doc_id", (F.col("first") + F.col("at")).alias("position"), "line_no", "cue_start"))


def write_phrase_index(lines: DataFrame, folder: str) -> None:
    """Write :func:`phrase_index` to a new folder in order of words; frequent words span several files."""
    order = ["word", "doc_id", "position"]
    phrase_index(lines).repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(folder)


def find_phrases(index: DataFrame, phrases: Sequence[str] = DEFAULT_PHRASES) -> DataFrame:
    """Per phrase, file and line: how many occurrences start in the line, and its cue's start.

    Phrases are cleaned as the text is; one without letters is found nowhere. The words of a
    phrase meet where they imply the same first position, so no occurrence is compared with another.
    """
    split = {p: re.sub("[^a-zA-Z \t\n\x0b\f\r]", "", p).lower().split() for p in phrases}
    wanted = [(p, word, at, len(words)) for p, words in split.items() for at, word in enumerate(words)]
    spark = index.sparkSession
    parts = F.broadcast(spark.createDataFrame(wanted, "phrase string, word string, at int, length int"))
    hits = index.where(F.col("word").isin(sorted({w[1] for w in wanted}))).join(parts, "word")
    first = F.col("at") == 0
    starts = (hits.groupBy("phrase", "doc_id", (F.col("position") - F.col("at")).alias("start"))
              .agg(count_rows().alias("found"), F.first("length").alias("length"),
                   F.max(F.when(first, F.col("line_no"))).alias("line_no"), F.max(F.when(first, F.col("cue_start"))).alias("cue_start"))
              .where("found = length"))
    return starts.groupBy("phrase", "doc_id", "line_no").agg(
        count_rows().alias("occurrences"), F.first("cue_start").alias("cue_start"))
