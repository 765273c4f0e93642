"""Build training sequences from raw documents: filter, deduplicate, decontaminate, mask and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data directory. All stages except the last preserve the input columns, including
any extra ones. Texts may be of any length, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from fleetprint.llm.decontamination import decontaminate
from fleetprint.llm.jaccard_join import jaccard_join
from fleetprint.llm.jobs import EOS_TOKEN_ID, default_tokenizer_path
from fleetprint.llm.keys import deduplicate_by_id
from fleetprint.llm.language import LanguageModel
from fleetprint.llm.packing import pack_documents
from fleetprint.llm.surrogates import resolve_surrogate_key, with_surrogates
from fleetprint.llm.tables import read_corpus_table
from fleetprint.storage import materialize_parquet

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified by a model fitted on ``docs``.

    Rows are scored on text only, so a null or incorrect ``lang`` does not drop a row. Null texts
    and texts with no letters are dropped. If no row has a ``lang`` label, only those are dropped.
    """
    model = LanguageModel.fit(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return docs.filter(model.identify("text")["score"] >= MIN_LANGUAGE_SCORE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each group of near-duplicates.

    Rows are first deduplicated by ID. Rows with a null text or a null ID are not treated as
    near-duplicates and are kept.
    """
    deduplicated_df = deduplicate_by_id(docs, "doc_id", "text")
    duplicate_ids_df = materialize_parquet(
        jaccard_join(deduplicated_df).filter(~col("kept")).select("doc_id")
    )
    unique_df = deduplicated_df.join(
        duplicate_ids_df.hint("shuffle_hash"), "doc_id", "left_anti"
    )
    return docs.filter(col("doc_id").isNull()).unionByName(unique_df)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text overlaps with the ``benchmark`` table. Rows with null text are kept."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars``. No rows are dropped."""
    masked_df = docs.withColumn(
        "text", with_surrogates("text", resolve_surrogate_key(docs))["text"]
    )
    return masked_df.withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into token ID sequences, treating null text as empty."""
    return pack_documents(docs, default_tokenizer_path(), EOS_TOKEN_ID)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize_parquet(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
