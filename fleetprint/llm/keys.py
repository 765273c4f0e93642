"""Helpers for joining on skewed keys and deduplicating by ID."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

ROWS_PER_SALT = 64

# Caps the broadcast list of hot keys. A key beyond the cap has under 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 20_000


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    frequency_col: str,
    spread_by: Column | str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, salting hot keys to reduce skew.

    Args:
        df: The large side of the join.
        lookup_df: The lookup table. Read twice, so it should be materialized or cheap to compute.
        join_key: The column to join on.
        frequency_col: The column of ``lookup_df`` holding each key's row count in ``df``.
        spread_by: The column hashed to derive the salt. Should vary within each key of ``df``.
        how: ``inner`` or ``left``.
        counts: One row per key, supplying ``frequency_col`` if ``lookup_df`` has duplicate keys.
    """
    hot_key_salts = least(
        ceil(col(frequency_col) / ROWS_PER_SALT), lit(get_shuffle_partitions(df))
    )
    hot_keys = (
        (lookup_df if counts is None else counts)
        .filter(col(frequency_col) > ROWS_PER_SALT)
        .orderBy(desc(frequency_col), join_key)
        .limit(MAX_HOT_KEYS)
        .select(join_key, hot_key_salts.alias("_slices"))
    )
    n_salts = coalesce("_slices", lit(1))

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(broadcast(hot_keys), join_key, "left")
            .withColumn("_salt", salt)
            .drop("_slices")
        )

    salted_df = with_salt(df, pmod(xxhash64(spread_by), n_salts))
    replicated_df = with_salt(lookup_df, explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [join_key, "_salt"], how).drop("_salt")


def deduplicate_by_id(df: DataFrame, id_col: str, content_col: str) -> DataFrame:
    """Drop rows with a null ID and keep the row with the greatest ``content_col`` for each ID.

    The duplicate check reads only the ID column, so the content is not shuffled when IDs are
    already unique.
    """
    non_null_df = df.filter(col(id_col).isNotNull())
    if (
        non_null_df.groupBy(col(id_col).alias("id"))
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return non_null_df
    row_struct = struct("*")
    sort_keys = desc(content_col), xxhash64(row_struct.cast("string"))
    rank = row_number().over(Window.partitionBy(id_col).orderBy(*sort_keys))
    ranked_df = non_null_df.select(row_struct.alias("row"), rank.alias("rank"))
    return ranked_df.filter("rank = 1").select("row.*")
