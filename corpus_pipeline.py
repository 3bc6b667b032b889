"""From raw documents to tokenised training data.

``STAGES`` names the steps in order.  Each takes ``(spark, docs, base_dir)``
and works on all rows the one before it kept; all but the last return the
columns of ``documents``.  ``run`` applies them to the documents of a data
folder and writes each result to the shared checkpoint folder before the next
stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.llm import languages, toxicity
from churnflow.llm.languages import lowest_score, train_languages
from churnflow.llm.near_copies import drop_near_copies
from churnflow.llm.pieces import encode_documents
from churnflow.llm.queries import tokenizer_file
from churnflow.llm.source_mix import mixed_documents
from churnflow.llm.toxicity import train_toxicity
from churnflow.runtime import Staged
from churnflow.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents in no known language, and name the language of those that lack it."""
    network = train_languages(docs, noise=True)
    return languages.keep_known_languages(docs, network, lowest_score(docs, network))


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that a classifier learned from the labels calls toxic."""
    return toxicity.drop_toxic(docs, train_toxicity(docs, read_table(spark, base_dir, "labels")))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat and leave out documents so that each source meets its share of words."""
    return mixed_documents(docs)


def tokenise(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, with its id, source and language."""
    encoded = encode_documents(docs, tokenizer_file("piece_bpe_32k.model"), decoded=True)
    return encoded.select("doc_id", "source", "lang", "ids", F.size("ids").cast("long").alias("n_tokens"), "decoded")


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near copies", keep_one_of_near_copies),
    ("source mix", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``base_dir``."""
    staged = Staged(spark, "corpus")
    docs = read_table(spark, base_dir, "documents")
    for _, stage in STAGES:
        docs = staged.save(stage(spark, docs, base_dir))
    return docs
