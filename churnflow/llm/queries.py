"""Named jobs over the document, page and embedding tables of a data folder.

Each job takes ``(spark, base_dir)``, applies one operator to a whole table
with its production settings, and returns the full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.llm.benchmark_leaks import benchmark_leaks
from churnflow.llm.collocations import collocations
from churnflow.llm.edited_tokens import edited_token_counts
from churnflow.llm.exact_search import highest_inner_products
from churnflow.llm.fill_middle import fill_in_middle, restored_text
from churnflow.llm.languages import identify_languages, train_languages
from churnflow.llm.maxent_lm import language_model_scores
from churnflow.llm.near_copies import near_copy_groups
from churnflow.llm.page_text import extract_pages
from churnflow.llm.pieces import token_digests
from churnflow.llm.source_mix import mix_report
from churnflow.llm.toxicity import score_toxicity, train_toxicity
from churnflow.llm.tree_search import nearest_by_cosine
from churnflow.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int) -> Column:
    """A document's part of ``parts``, by the CRC-32 of its decimal doc_id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def _with_part(result: DataFrame, held_out: Column, *columns: str) -> DataFrame:
    held = F.coalesce(held_out, F.lit(False)).alias("held_out")
    return result.select("doc_id", held, *columns)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, base_dir, "documents")
    network = train_languages(docs.where(fold(4) != 2))
    return _with_part(identify_languages(docs, network), fold(4) == 2, "lang_pred", "score")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """SentencePiece token counts of every document with digests of ids and decoded text."""
    return token_digests(read_table(spark, base_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = read_table(spark, base_dir, "documents")
    labels = read_table(spark, base_dir, "labels")
    model = train_toxicity(docs, labels.where(fold(5) != 0))
    return _with_part(score_toxicity(docs, model), fold(5) == 0, "score", "predicted")


def document_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document under models of nine tenths of them."""
    return language_model_scores(read_table(spark, base_dir, "documents"), fold(10) == 0)


def similar_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most similar rows found for every fiftieth embedding."""
    return nearest_by_cosine(read_table(spark, base_dir, "embeddings"))


def masked_document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document before and after its personal data is masked."""
    return edited_token_counts(read_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words a weighted mix of the sources takes of every document."""
    return mix_report(read_table(spark, base_dir, "documents"))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies each document belongs to, and the one that stays."""
    return near_copy_groups(read_table(spark, base_dir, "documents"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_pages(read_table(spark, base_dir, "pages"))


def highest_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five highest integer inner products for every fiftieth embedding, exactly."""
    return highest_inner_products(read_table(spark, base_dir, "embeddings"))


def document_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations(read_table(spark, base_dir, "documents"))


def infilling_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document rearranged for infilling, with digests of the new text and of the one rebuilt from it."""
    made = fill_in_middle(read_table(spark, base_dir, "documents"))
    return made.select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def leaked_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and a digest of those items."""
    found = benchmark_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
