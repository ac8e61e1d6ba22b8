"""Entry points of the corpus operators: each reads its table from a folder of tables.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds one
``<table>.parquet`` per table, applies an operator to the whole table and returns one row
per document or page, unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import (decontaminate, html_text, jaccard, language_model, personal_data, quality, repeats, tokens,
               url_filter, warc, whitening)

# Sites of a host or domain, by the beginning of their paths; the longest rule decides.
URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/"))
# Hosts with one of these words in their names are listed as unwanted.
UNWANTED_HOST_WORDS = ("adult", "ads", "bets", "casino", "pills", "spam")

RANK_FILE = "byte_bpe_50k.tiktoken"


def rank_file(folder: str | None = None) -> bytes:
    """The tokenizer's ranks, from ``folder`` or the one that TOKENIZER_DIR names."""
    return tokens.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without its long repeated byte strings."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).drop("kept")


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on each page's URL by site rules and a list of unwanted hosts."""
    pages = read_table(spark, data_dir, "pages")
    return url_filter.filter_urls(pages, URL_RULES, url_filter.hosts_with_words(pages, UNWANTED_HOST_WORDS))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability under a suffix tree and under plain word shares."""
    return language_model.score_documents(read_table(spark, data_dir, "documents"))


def find_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark: one row per document and item."""
    return decontaminate.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of each document's text and whether it passes the quality rules."""
    return quality.judge_documents(read_table(spark, data_dir, "documents"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and digests of each document's token ids and of their decoding."""
    encoded = tokens.encode_documents(read_table(spark, data_dir, "documents"), rank_file())
    ids = F.col("token_ids").cast("string")
    ids = F.replace(F.substring(ids, F.lit(2), F.length(ids) - 2), F.lit(", "), F.lit(" "))
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return html_text.main_text(read_table(spark, data_dir, "pages"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document has personal data, with counts of the fixed patterns."""
    found = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), redact=False)
    kinds = F.transform("fixed", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(personal_data.joined_spans("fixed"), 256).alias("base_sha256"),
                        personal_data.joined_spans("fixed", "learned").alias("spans"))


def link_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return jaccard.linked_documents(read_table(spark, data_dir, "documents"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and say what those hold on each page."""
    return warc.archived_pages(warc.write_archives(read_table(spark, data_dir, "pages")))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading whitened components of each embedding.

    ``deviation`` is null where it exceeds a 64-bit integer.
    """
    found = whitening.whiten(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
