"""Each operator over the documents or vectors of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.language import held_out, identify_language, learn_languages
from tradelens.llm.licenses import scan_licences, word_rarity
from tradelens.llm.lm import score_documents
from tradelens.llm.mixing import mix_sources
from tradelens.llm.neighbours import nearest_neighbours
from tradelens.llm.ngram_join import ngram_jaccard_join
from tradelens.llm.packing import pack_documents
from tradelens.llm.phrases import collocations
from tradelens.llm.quality import judge_quality, language_profiles, text_statistics
from tradelens.llm.ranking import ranked_search
from tradelens.llm.record_files import write_token_records
from tradelens.llm.sharding import stratified_shards
from tradelens.llm.work import saved
from tradelens.session import new_work_dir
from tradelens.sources.tables import read_table


def vocabulary_path() -> str:
    """The byte-level BPE vocabulary in the tokenizer folder."""
    return f"file://{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of documents that share 85 % of their 4-word shingles."""
    return ngram_jaccard_join(read_table(spark, data_dir, "documents"), words=4, percent=85)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in a stream mixed to tempered source weights."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("row.doc_id", "row.source", "block", "release", "deadline", "slot", "start")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token sequences of up to 1024 ids."""
    return pack_documents(read_table(spark, data_dir, "documents"), vocabulary_path())


def mixture_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of the same mixture and size in rows."""
    shards = stratified_shards(read_table(spark, data_dir, "documents"), 16)
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "source")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = learn_languages(docs.where(~held_out("doc_id", 5)))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "row.doc_id", held_out("row.doc_id", 5).alias("held_out"), "lang_pred", "score")


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that documents name or quote."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return scan_licences(docs, word_rarity(docs)).select("row.doc_id", "*").drop("row")


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict for every document."""
    stats = saved(text_statistics(read_table(spark, data_dir, "documents"), keep=["doc_id"]), "text-statistics")
    return judge_quality(stats, language_profiles(stats)).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "char_distance", "word_distance")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five nearest vectors for every fiftieth one, searched among all."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learned from nine tenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rows = docs.withColumn("held_out", held_out("doc_id", 10)).select("doc_id", "held_out", "text")
    scored = score_documents(rows.select(F.struct("doc_id", "held_out").alias("key"), "text"), ~F.col("key.held_out"))
    return scored.select("row.key.*", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place and checksum of every document in a fresh set of binary record files."""
    return write_token_records(read_table(spark, data_dir, "documents"), vocabulary_path(), new_work_dir(spark, "token-records"))


def phrase_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language that are most typical of it."""
    return collocations(read_table(spark, data_dir, "documents").select("text", "lang"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that rank highest for each benchmark item."""
    return ranked_search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
