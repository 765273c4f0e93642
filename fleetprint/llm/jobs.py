"""Predefined corpus jobs. Each applies one operator to a full table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    size,
    sort_array,
)

from fleetprint.llm.decontamination import flag_contamination
from fleetprint.llm.embedding_dedup import dedup_embeddings
from fleetprint.llm.jaccard_join import jaccard_join
from fleetprint.llm.language import LanguageModel
from fleetprint.llm.license_templates import NOTICES, PHRASES
from fleetprint.llm.licenses import scan_licenses
from fleetprint.llm.packing import pack_documents
from fleetprint.llm.quality import QualityModel
from fleetprint.llm.surrogates import resolve_surrogate_key, with_surrogates
from fleetprint.llm.tables import read_corpus_table
from fleetprint.llm.toxicity import SeverityModel

TOKENIZER_NAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def default_tokenizer_path() -> str:
    """Return the tokenizer path, using the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links (cosine similarity >= 0.95), connected component and keep flag."""
    return dedup_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high-quality prose, without labelled data."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = docs.select("doc_id", QualityModel.fit(docs).score("text").alias("score"))
    return scored.withColumn("kept", col("score") >= 0.5)


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity (0 to 3), grade and toxicity flag.

    The labels are binary, so a flagged text is graded by its offensive word count: 1 for up to
    three, 2 for up to nine and 3 for more. ``score`` is the probability of a grade above 0.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    assessment = SeverityModel.fit(
        docs, labels, n_grades=2, intensities=(4, 10)
    ).assess("text")
    return docs.select("doc_id", assessment.alias("x")).selectExpr(
        "doc_id",
        "x.severity",
        "x.grade",
        "x.exceeds[0] AS score",
        "x.grade > 0 AS toxic",
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates and report the counts and types replaced."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", with_surrogates("text", resolve_surrogate_key(docs)).alias("x")
    ).select(
        "doc_id",
        "x.text",
        size("x.entities").cast("bigint").alias("n_mentions"),
        size(array_distinct("x.entities.entity")).cast("bigint").alias("n_entities"),
        _join_sorted_distinct(col("x.entities.kind")).alias("kinds"),
    )


def license_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, with the coverage of its best match as ``score``.

    The ``base`` columns, ``first_word`` and ``last_word`` cover only matches of ``PHRASES``.
    ``labels`` also includes matches of ``NOTICES``.
    """
    scanned = scan_licenses(
        read_corpus_table(spark, data_dir, "documents"), PHRASES + NOTICES
    )
    phrase_matches = F.filter("matches", lambda match: match["template"] < len(PHRASES))
    return scanned.select(
        "doc_id",
        "n_words",
        size(phrase_matches).cast("bigint").alias("n_base"),
        array_min(phrase_matches["start"]).alias("first_word"),
        array_max(phrase_matches["start"]).alias("last_word"),
        _join_sorted_distinct(phrase_matches["label"]).alias("base_labels"),
        _join_sorted_distinct(col("matches.label")).alias("labels"),
        coalesce(array_max("matches.coverage"), lit(0.0)).alias("score"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    prediction = LanguageModel.fit(docs.filter(~held_out)).identify("text")
    predictions_df = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return predictions_df.select("doc_id", "held_out", "guess.*")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents sharing a 13-gram with a benchmark item, allowing two changed words."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return flag_contamination(docs, read_corpus_table(spark, data_dir, "benchmark"))


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's links (Jaccard similarity >= 0.8 on 5-word shingles) and class."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 4,096 tokens and return each chunk's placement.

    Each chunk fills its sequence, so ``offset`` is always 0. Token IDs are reported as a checksum.
    """
    chunks = pack_documents(
        read_corpus_table(spark, data_dir, "documents"),
        default_tokenizer_path(),
        EOS_TOKEN_ID,
    )
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "0L AS offset",
        "bucket",
        "bucket_position",
    )


def _join_sorted_distinct(names: Column) -> Column:
    return array_join(sort_array(array_distinct(names)), ",")
