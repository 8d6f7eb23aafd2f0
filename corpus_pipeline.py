"""From raw documents to digests of training tokens, in five stages.

Each stage takes the session, the documents that the stage before it kept, and the folder of corpus
tables. All but the last return documents with their columns as they came.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.llm import bpe_tree, language_id, leak_search, line_quality, near_copies
from ledgerlift.llm.storage import corpus_table, stored


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove failing lines, and documents that are too short, repetitive or mostly failing lines."""
    return line_quality.clean_lines(docs)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that read like none of the languages labelled in the input."""
    return language_id.keep_known_languages(docs, language_id.learn_languages(docs, F.lit(True)))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that contain an item of the ``benchmark`` table."""
    return leak_search.drop_leaks(docs, corpus_table(spark, sf_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode what is left, decode it again, and return counts and digests per document."""
    ranks = bpe_tree.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return bpe_tree.token_digests(docs, ranks)


STAGES = [
    ("quality rules", good_quality),
    ("language", known_language),
    ("near copies", one_of_each),
    ("benchmark leaks", without_benchmark),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, storing what each returns."""
    docs = corpus_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stored(stage(spark, docs, sf_dir), f"corpus-stage-{number}")
    return docs
