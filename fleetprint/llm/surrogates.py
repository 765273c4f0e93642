"""Pseudonymize PII with keyed surrogates of the same type, so that text still reads naturally.

A surrogate depends only on the key and the entity. The same person, address or number therefore
gets the same surrogate in every document, and no lookup table is built, shuffled or stored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import compress, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fleetprint.llm.formats import pseudonymize
from fleetprint.llm.personal_data import DETECTORS, Detector, Mention, find_mentions
from fleetprint.llm.words import decode, map_texts

# Spark redacts a config value from its logs if the key contains "secret".
SURROGATE_KEY_CONF = "spark.fleetprint.surrogates.secret"

_ENTITIES_TYPE = (
    "array<struct<kind: string, entity: bigint, start: bigint, end: bigint>>"
)
_MAX_SURROGATE_ATTEMPTS = 64


def with_surrogates(
    text: Column | str, key: str, detectors: Sequence[Detector] = DETECTORS
) -> Column:
    """Return a struct of the pseudonymized ``text`` and the ``entities`` replaced in it.

    Names, e-mail addresses, phone numbers, IP addresses, card, account and social security numbers
    and credentials are replaced. A given name maps to another of the same gender and script. Other
    values keep their length, case, script, separators and checksum validity.

    Mentions of the same entity share a surrogate, regardless of case or separators. A surrogate is
    regenerated if it collides with a real value or another entity's surrogate in the same document;
    only then does it differ from the one used in other documents.

    Texts may be of any length. Null, empty and PII-free texts are returned unchanged with no
    entities. Each entity has a ``kind``, ``start`` and ``end`` offsets in the new text, and an
    ``entity`` id shared by all mentions of that entity in the document.

    Args:
        text: The column to pseudonymize.
        key: The pseudonymization key. Keep it secret: it can be used to reverse the replacement.
        detectors: The PII detectors to apply.
    """
    if not key:
        raise ValueError("Surrogates need a key.")
    hashed_key = hashlib.sha256(key.encode()).digest()
    entities_type = to_arrow_type(DataType.fromDDL(_ENTITIES_TYPE))
    prefilter_pattern = "|".join(f"(?:{detector.trigger})" for detector in detectors)

    def pseudonymize_batch(texts: pa.Array) -> pa.Array:
        is_candidate = pc.fill_null(
            pc.match_substring_regex(texts, prefilter_pattern), False
        )
        candidates = texts.filter(is_candidate)
        trigger_masks = [
            pc.match_substring_regex(candidates, d.trigger).to_pylist()
            for d in detectors
        ]
        new_texts, entities = [], [[]] * len(texts)
        for row, raw_text, *flags in zip(
            np.flatnonzero(is_candidate), decode(candidates), *trigger_masks
        ):
            mentions = find_mentions(raw_text, compress(detectors, flags))
            new_text, entities[row] = _replace(hashed_key, raw_text, mentions)
            new_texts.append(new_text)
        fields = [
            pc.replace_with_mask(texts, is_candidate, pa.array(new_texts, texts.type)),
            pa.array(entities, entities_type),
        ]
        return pa.StructArray.from_arrays(fields, ["text", "entities"])

    return map_texts(
        pseudonymize_batch, text, f"struct<text: string, entities: {_ENTITIES_TYPE}>"
    )


def resolve_surrogate_key(docs_df: DataFrame) -> str:
    """Return the key set in ``SURROGATE_KEY_CONF``, or derive one from all texts in ``docs_df``.

    The derived key is stable across reruns and cannot be computed without the whole raw corpus. It
    requires a full scan and changes with the corpus, so recurring jobs should set their own key.
    """
    if key := docs_df.sparkSession.conf.get(SURROGATE_KEY_CONF, None):
        return key
    hash_sums = (
        F.sum(xxhash64(lit(seed), "text").cast("decimal(38, 0)")) for seed in range(4)
    )
    return str(tuple(docs_df.agg(*hash_sums).first()))


def _canonicalize_entity(kind: str, value: str) -> tuple[str, str]:
    """Return the normalized key shared by all mentions of an entity."""
    if kind in ("phone", "card", "iban", "ssn"):
        value = "".join(filter(str.isalnum, value))
    return kind, value.lower()


def _generate_surrogate_candidates(key: bytes, kind: str, value: str) -> Iterator[str]:
    """Yield candidate surrogates, falling back to a numeric suffix once attempts are exhausted."""
    for _ in range(_MAX_SURROGATE_ATTEMPTS):
        value = pseudonymize(key, kind, value)
        yield value
    yield from (f"{value}{suffix}" for suffix in count(2))


def _replace(key: bytes, text: str, mentions: list[Mention]) -> tuple[str, list[dict]]:
    """Replace mentions with surrogates and return the new text and the surrogate spans."""
    variants_by_entity: dict[tuple[str, str], dict[str, None]] = {}
    for start, end, kind in mentions:
        variants_by_entity.setdefault(_canonicalize_entity(kind, text[start:end]), {})[
            text[start:end]
        ] = None

    reserved = set(variants_by_entity)
    replacements = {}
    for entity_id, ((kind, _), variants) in enumerate(variants_by_entity.items()):
        candidates = zip(
            *(_generate_surrogate_candidates(key, kind, value) for value in variants)
        )
        selected = next(
            candidate
            for candidate in candidates
            if _canonicalize_entity(kind, candidate[0]) not in reserved
        )
        reserved.add(_canonicalize_entity(kind, selected[0]))
        replacements |= {
            (kind, value): (entity_id, new_value)
            for value, new_value in zip(variants, selected, strict=True)
        }

    parts = []
    entities = []
    input_offset = 0
    output_offset = 0
    for start, end, kind in mentions:
        entity_id, surrogate = replacements[kind, text[start:end]]
        parts += [text[input_offset:start], surrogate]
        new_start = output_offset + start - input_offset
        input_offset = end
        output_offset = new_start + len(surrogate)
        entities.append(
            {
                "kind": kind,
                "entity": entity_id,
                "start": new_start,
                "end": output_offset,
            }
        )
    return "".join([*parts, text[input_offset:]]), entities
