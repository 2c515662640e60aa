"""The corpus operators with production parameters: ``(spark, folder)`` to a DataFrame.

``folder`` holds the tables as ``<name>.parquet``: ``documents`` (doc_id,
text, lang, source), ``labels`` (doc_id, quality, toxic) and ``benchmark``
(item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from costlens.llm import decontaminate as benchmark_search
from costlens.llm import (boilerplate, fingerprints, language, licenses, mixing, ngram_join as ngrams, quality, ranked_search,
                          repeats, tokens, toxicity)
from costlens.llm.tables import read_table


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words each document contributes to a mix of sources weighing 5, 2 and 1."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    return quality.quality_rules(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def encode_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Position, length and checksum of every document in the token files.

    ``tokenizer_dir`` defaults to the environment's TOKENIZER_DIR.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return tokens.encode_tokens(read_table(spark, folder, "documents"), tokenizer)


def decontaminate(spark: SparkSession, folder: str) -> DataFrame:
    """Words and benchmark items that each document shares with the benchmark."""
    return benchmark_search.find_contamination(read_table(spark, folder, "documents"),
                                               read_table(spark, folder, "benchmark"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels."""
    return toxicity.score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def identify_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled ones outside the held-out part."""
    return language.identify_language(read_table(spark, folder, "documents"))


def remove_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that stand on ten sources or more."""
    return boilerplate.remove_boilerplate(read_table(spark, folder, "documents"))


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Known licence texts and notices in the documents."""
    return licenses.find_licenses(read_table(spark, folder, "documents"))


def ngram_join(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word sequences."""
    return ngrams.similar_documents(read_table(spark, folder, "documents"))


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the 50-byte strings that an earlier document has."""
    return repeats.remove_repeats(read_table(spark, folder, "documents"))


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    return ranked_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and its group of near copies."""
    return fingerprints.near_copies(read_table(spark, folder, "documents"))
