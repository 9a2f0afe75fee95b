"""Prepare a corpus of documents for training, stage by stage.

Each stage takes (spark, docs, data_dir), works on all documents that the one
before kept, and is written to a table that the next one reads.  All but the
last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.language import UNKNOWN, identify_language, learn_languages
from tradelens.llm.mixing import in_mixed_order, mix_sources
from tradelens.llm.ngram_join import keep_first_of_each_class
from tradelens.llm.packing import pack_documents
from tradelens.llm.quality import good_documents
from tradelens.llm.queries import vocabulary_path
from tradelens.llm.work import saved
from tradelens.sources.tables import read_table

# A language guess below this probability rejects the document.
MIN_LANGUAGE_SCORE = 0.5
# So does a share of known words below this part of what is usual in the language.
MIN_LANGUAGE_FIT = 0.5


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return good_documents(docs)


def language_id(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the corpus labels, told with some certainty;
    missing labels are filled in."""
    found = identify_language(docs, learn_languages(docs)).where(
        (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)
        & (F.col("fit") >= MIN_LANGUAGE_FIT))
    return found.select(*[F.coalesce("row.lang", "lang_pred").alias(c) if c == "lang" else f"row.{c}"
                          for c in docs.columns])


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return keep_first_of_each_class(docs, words=5, percent=80)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, in the order of a stream mixed to the source weights."""
    return in_mixed_order(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences, numbered in the order of
    the mixed stream.  A table keeps no order, so places are worked out again."""
    mixed = mix_sources(docs).select("row.doc_id", "row.text", "place")
    return pack_documents(mixed, vocabulary_path(), place=F.col("place"))


STAGES = [
    ("quality rules", quality_rules),
    ("language ID", language_id),
    ("near duplicates", near_duplicates),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
