"""Benchmark passages in training text, found with spaced seeds and without leaving the JVM.

An *overlap* is a window of words in a document that equals a window of a benchmark item except for
a few substituted words. A *seed* is the hash of the words that a fixed mask selects. The masks are
chosen so that wherever the substitutions fall, some mask skips them all somewhere in the window
(Burkhardt and Kärkkäinen 2003). Joining the seeds of both sides therefore misses no overlap, and
the words around each hit are then compared.

A document's seeds first meet a Bloom filter of the benchmark's, whose size is bounded. Only those
that pass it ever leave their task, each with the few words around it.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fleetprint import storage
from fleetprint.llm.keys import salted_join
from fleetprint.storage import broadcast_if_small, materialize, materialize_parquet

# The filter has at most so many rows of 64 bits. At ten million seeds, it passes 1% of all others.
FILTER_ROWS = 1 << 21

_WORD_PATTERN = r"\p{IsHan}|[\p{L}\p{M}\p{N}&&\P{IsHan}]+"
_SIMPLE_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_HAN_PREFILTER_PATTERN = r"[^\x00-\x{2E7F}]"


def _mask_offsets(mask: str) -> list[int]:
    return [k for k, flag in enumerate(mask) if flag == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """What counts as an overlap, and masks that find every one.

    Attributes:
        window: The words in an overlap.
        substitutions: How many of them may differ.
        masks: ``1`` for a word that is hashed and ``0`` for one that is ignored.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110011")

    def __post_init__(self):
        placements = [
            {shift + k for k in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for changed in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(changed) for placement in placements):
                raise ValueError(
                    f"The masks miss an overlap with substitutions at {changed}."
                )

    @property
    def margin(self) -> int:
        """How far before a seed an overlap that contains it can start."""
        return self.window - min(map(len, self.masks))


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """One row for each document text and benchmark item that overlap.

    Words are runs of letters and digits, or single Han characters, whatever their case. An item
    shorter than the window must occur whole and unchanged; one shorter than the shortest mask is
    too common a phrase to count. Null and empty texts overlap with nothing. Of several items that
    agree in all words around a seed, only the smallest ``item_id`` is credited there, so copies of
    an item count once. Items that share a prompt and then differ each overlap with a document that
    quotes the prompt; take such a prompt off the items first.

    Args:
        docs: ``doc_id`` and ``text``, of any length.
        benchmark: ``item_id`` and ``text``. Its seeds are broadcast if they are few enough, and
            otherwise joined by a shuffle in which much-quoted ones are salted.
        seeds: The window, the tolerance and the masks.

    Returns:
        ``doc_id``; ``text_hash``, which tells apart different texts under one id; ``item_id``;
        ``first_word`` and ``last_word`` of the document that lie in an overlap, from 0; and
        ``substitutions``, the fewest in any of the overlaps.
    """
    index = materialize(
        _explode_seeds(benchmark.select("item_id", "text"), seeds)
        .select(
            "item_id",
            "seed",
            _seed_context(seeds).alias("item_context"),
            least(size("words") - seeds.margin, lit(seeds.window)).alias("width"),
        )
        .groupBy("seed", "item_context", "width")
        .agg(F.min("item_id").alias("item_id"))
    )
    seeded = _explode_seeds(
        docs.select("doc_id", xxhash64("text").alias("text_hash"), "text"), seeds
    )
    likely = (
        _apply_bloom_filter(seeded, index)
        .withColumn("context", _seed_context(seeds))
        .drop("words")
    )
    hits = _join_benchmark_index(likely, index)
    start = col("position") - seeds.margin + col("shift")
    return (
        hits.select(
            "doc_id",
            "text_hash",
            "item_id",
            "position",
            "width",
            _verify_windows(seeds),
        )
        .groupBy("doc_id", "text_hash", "item_id")
        .agg(
            F.min(start).cast("bigint").alias("first_word"),
            F.max(start + col("width") - 1).cast("bigint").alias("last_word"),
            F.min("substitutions").cast("bigint").alias("substitutions"),
        )
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """One row for each row of ``docs``, saying whether it overlaps with any benchmark item.

    Each row is judged by its own text, also where ids repeat or are null. Other columns are
    ignored, and nothing is flagged if the benchmark is empty. See :func:`find_overlaps`.

    Returns:
        ``doc_id``, ``contaminated``, ``n_items``, and for a contaminated row the smallest
        ``item_id`` and ``first_word``, the greatest ``last_word`` and the fewest ``substitutions``.
    """
    rows = docs.select("doc_id", xxhash64("text").alias("text_hash"))
    found = _aggregate_overlaps_by_text(find_overlaps(docs, benchmark, seeds))
    return rows.join(
        found, _text_join_condition("doc_id", col("text_hash")), "left"
    ).select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "item_id",
        "first_word",
        "last_word",
        "substitutions",
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """The rows that :func:`flag_contamination` does not flag, with all their columns."""
    found = _aggregate_overlaps_by_text(find_overlaps(docs, benchmark, seeds))
    rows = docs.select(struct("*").alias("row"))
    same = _text_join_condition("row.doc_id", xxhash64("row.text"))
    return rows.join(found, same, "left_anti").select("row.*")


def _explode_seeds(rows: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """One row per ``position`` and mask that fits there, with its ``seed``.

    ``words`` holds the text's word hashes after a margin of nulls. Generated code passes it from
    row to row without copying it.
    """
    lowered = lower(coalesce("text", lit("")))
    pattern = when(col("text").rlike(_HAN_PREFILTER_PATTERN), _WORD_PATTERN).otherwise(
        _SIMPLE_WORD_PATTERN
    )
    hashes = transform(
        regexp_extract_all(lowered, pattern, 0), lambda word: xxhash64(word)
    )
    words = concat(array_repeat(lit(None).cast("bigint"), seeds.margin), hashes)
    last_position = greatest(size("words") - seeds.window, lit(0))

    def seed(mask: str) -> Column:
        at = col("position") + seeds.margin
        selected = (get("words", at + k) for k in _mask_offsets(mask))
        return when(
            at + len(mask) <= size("words"), xxhash64(lit(int(mask, 2)), *selected)
        )

    return (
        rows.withColumn("words", words)
        .drop("text")
        .withColumn("position", explode(sequence(lit(0), last_position)))
        .withColumn("seed", explode(array(*map(seed, seeds.masks))))
        .filter(col("seed").isNotNull())
    )


def _apply_bloom_filter(seeded: DataFrame, index: DataFrame) -> DataFrame:
    """The rows whose seed is in ``index``, and a few more. A seed sets three bits of one row."""
    row = pmod(shiftright("seed", 18), lit(FILTER_ROWS))
    bits = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {k}) & 63))" for k in (0, 6, 12)
        )
    )
    bloom = index.groupBy(row.alias("filter_row")).agg(
        bit_or(bits).alias("filter_bits")
    )
    passes = (row == col("filter_row")) & (bits.bitwiseAND(col("filter_bits")) == bits)
    return seeded.join(broadcast(bloom), passes, "left_semi")


def _join_benchmark_index(hits: DataFrame, index: DataFrame) -> DataFrame:
    """Each hit beside each entry of ``index`` that has its seed."""
    if index.count() <= storage.MAX_BROADCAST_ROWS:
        return hits.join(broadcast(index), "seed")
    hits = materialize_parquet(hits)
    counts = materialize(hits.groupBy("seed").count())
    place = struct("doc_id", "text_hash", "position")
    return salted_join(hits, index, "seed", "count", spread_by=place, counts=counts)


def _seed_context(seeds: SpacedSeeds) -> Column:
    """The words of all windows that could contain the row's seed."""
    return F.slice("words", col("position") + 1, seeds.margin + seeds.window)


def _verify_windows(seeds: SpacedSeeds) -> Column:
    """A row of ``shift, substitutions`` for each window in which the two contexts overlap.

    A window that reaches beyond either text has a null count, and so does not pass.
    """
    differs = zip_with("context", "item_context", lambda a, b: (a != b).cast("int"))
    allowed = when(col("width") == seeds.window, seeds.substitutions).otherwise(0)

    def windows(flags: Column) -> Column:
        def measure(shift: Column) -> Column:
            count = aggregate(
                F.slice(flags, shift + 1, "width"), lit(0), lambda a, b: a + b
            )
            return struct(shift.alias("shift"), count.alias("substitutions"))

        return transform(sequence(lit(0), size(flags) - col("width")), measure)

    measured = flatten(transform(array(differs), windows))
    return inline(F.filter(measured, lambda window: window["substitutions"] <= allowed))


def _aggregate_overlaps_by_text(overlaps: DataFrame) -> DataFrame:
    keys = col("doc_id").alias("found_id"), col("text_hash").alias("found_hash")
    return broadcast_if_small(
        overlaps.groupBy(*keys).agg(
            F.count("*").alias("n_items"),
            F.min("item_id").alias("item_id"),
            F.min("first_word").alias("first_word"),
            F.max("last_word").alias("last_word"),
            F.min("substitutions").alias("substitutions"),
        )
    )


def _text_join_condition(id_col: str, text_hash: Column) -> Column:
    return col(id_col).eqNullSafe(col("found_id")) & (text_hash == col("found_hash"))
