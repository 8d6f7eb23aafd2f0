"""The operations of this package applied to the tables of a corpus folder.

Every query takes the session and the folder that holds ``documents``, ``pages``, ``labels`` and
``benchmark`` as Parquet, and covers every row of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.llm import (
    bpe_tree, interpolated_lm, language_id, leak_search, license_rules, line_quality, near_copies, page_text, personal_data, target_resampling,
    token_alignment, token_files, toxic_passages,
)
from ledgerlift.llm.storage import corpus_table


def fold(parts: int) -> Column:
    """Part of the corpus that a document belongs to, fixed by its id; a null id is in part 0."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts)), F.lit(0))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Figures and verdict of the line-first quality rules for every document."""
    return line_quality.quality_report(corpus_table(spark, sf_dir, "documents"))


def document_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; part 2 of 4 is held out from learning."""
    docs = corpus_table(spark, sf_dir, "documents")
    samples = language_id.learn_languages(docs, fold(4) != 2)
    found = language_id.detect_language(docs, samples)
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "n_letters", "phrases_per_letter")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document with its toxic passages; part 0 of 5 is held out from learning."""
    docs, labels = corpus_table(spark, sf_dir, "documents"), corpus_table(spark, sf_dir, "labels")
    found = toxic_passages.detect_toxicity(docs, toxic_passages.learn_toxicity(docs, labels, fold(5) != 0))
    return found.select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"),
        "evidence", "passages",
    )


def token_corpus(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the corpus as files of token ids and return each document's place in them, as read back."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    definition = token_files.tokenizer_definition(os.path.join(folder, "word_bpe_49k.json"))
    return token_files.read_corpus(token_files.write_corpus(corpus_table(spark, sf_dir, "documents"), definition, end_id=1))


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digests of every document's byte-level BPE tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = bpe_tree.read_ranks(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
    return bpe_tree.token_digests(corpus_table(spark, sf_dir, "documents"), ranks)


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group of near copies of every document, by four-word shingles at 80 percent similarity."""
    return near_copies.near_copies(corpus_table(spark, sf_dir, "documents"), near_copies.Similarity(words=4))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the share of it they hold."""
    return leak_search.find_leaks(corpus_table(spark, sf_dir, "documents"), corpus_table(spark, sf_dir, "benchmark"))


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page, without what its site repeats."""
    return page_text.main_text(corpus_table(spark, sf_dir, "pages"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences named in every document."""
    return license_rules.scan_licenses(corpus_table(spark, sf_dir, "documents"))


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document under a language model; part 2 of 7 is held out from learning."""
    scored = interpolated_lm.language_model_scores(corpus_table(spark, sf_dir, "documents"), fold(7) != 2)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers of every document."""
    return personal_data.detect_personal_data(corpus_table(spark, sf_dir, "documents"))


def benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quarter of the documents drawn for their likeness to the benchmark texts, with every document's weight."""
    drawn = target_resampling.resample(corpus_table(spark, sf_dir, "documents"), corpus_table(spark, sf_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def document_alignment(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Groups and links of a byte-level and a piece tokenizer for every document, with corpus-wide pair counts."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    definition = token_files.tokenizer_definition(os.path.join(folder, "byte_bpe_50k.json"))
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as model:
        return token_alignment.align_tokenizers(corpus_table(spark, sf_dir, "documents"), definition, model.read())
