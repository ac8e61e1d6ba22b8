"""From raw documents to token ids, in stages that each read what the one before wrote.

Every stage takes (spark, docs, data_dir) with the columns of ``documents``: doc_id, text,
lang, source, n_chars. All but the last return these columns. Null and empty texts don't pass
the quality rules; documents with missing or repeated ids are told apart by their texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.decontaminate import find_leaks
from lectern.llm.jaccard import keep_one_of_each, row_key
from lectern.llm.personal_data import find_personal_data
from lectern.llm.quality import judge_documents
from lectern.llm.queries import rank_file
from lectern.llm.storage import saved
from lectern.llm.tokens import encode_documents
from lectern.operators.joins import broadcast_if_small
from lectern.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = judge_documents(docs.select(F.struct(*docs.columns).alias("doc"), "text", "lang"), carry=["doc"])
    return judged.where("kept").select("doc.*")


def drop_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of similar ones."""
    return keep_one_of_each(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a benchmark item, each judged by its own text whatever its doc_id."""
    keyed = docs.withColumn("_key", row_key())
    leaks = find_leaks(keyed.select(F.col("_key").alias("doc_id"), "text"), read_table(spark, data_dir, "benchmark"))
    leaks = saved(leaks.select(F.col("doc_id").alias("_key")).distinct(), "leaks")
    return keyed.join(broadcast_if_small(leaks), "_key", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind in brackets."""
    found = find_personal_data(docs)
    return found.withColumns({"text": F.col("redacted"), "n_chars": F.length("redacted").cast("long")}).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document (doc_id, n_tokens, token_ids)."""
    return encode_documents(docs, rank_file()).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality rules", keep_good),
    ("similar documents", drop_similar),
    ("benchmark leaks", drop_leaks),
    ("personal data", mask_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
