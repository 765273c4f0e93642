"""Tests for PII pseudonymization. All names, addresses, numbers and credentials are synthetic."""

import ipaddress
import re

import pytest

from fleetprint.llm import jobs
from fleetprint.llm.formats import pseudonymize
from fleetprint.llm.personal_data import (
    GIVEN_NAMES,
    find_mentions,
    iban_checksum,
    luhn_checksum,
)
from fleetprint.llm.surrogates import (
    SURROGATE_KEY_CONF,
    resolve_surrogate_key,
    with_surrogates,
)
from tests.llm.support import create_documents_df, read_local_rows
from tests.support import collect_sorted_rows

KEY = "a key for the tests"

# Each example is (preceding text, PII value, entity kind).
PII_EXAMPLES = [
    ("write to ", "jo.doe42@mail.example.org", "email"),
    ("+1 ", "(212) 555-0147", "phone"),
    ("call ", "212.555.0147", "phone"),
    ("+49 ", "30 1234567", "phone"),
    ("host ", "192.0.2.17", "ipv4"),
    ("host ", "2001:db8::8a2e:370:7334", "ipv6"),
    ("card ", "4111 1111 1111 1111", "card"),
    ("card ", "378282246310005", "card"),
    ("card ", "1234567812345678", "card"),
    ("number ", "078-05-1120", "ssn"),
    ("account ", "GB82 WEST 1234 5698 7654 32", "iban"),
    ("AKIA", "EXAMPLE0EXAMPLE0", "secret"),
    ("password=", "0123abcd4567", "secret"),
    ('API_KEY: "', "not-a-real-key", "secret"),
    ("Dr. ", "Okonkwo", "name"),
]

NON_PII_TEXT = """Version 1.2.3.4.5 of 2024-03-10 12:30:45 costs 1,234,567.89; pi is 3.1415926535897932.
    The secret: nobody knows. A token of std::vector @ noon, 999.1.1.1, in New York, with Anna."""


def pseudonymize_texts(spark, texts, key=KEY):
    result_df = create_documents_df(spark, enumerate(texts)).select(
        "doc_id", with_surrogates("text", key)
    )
    return [result for _, result in collect_sorted_rows(result_df)]


def shape(value):
    return re.sub(r"\d", "9", re.sub("[A-Z]", "A", re.sub("[a-z]", "a", value)))


def test_surrogates_preserve_format_for_each_pii_kind(spark):
    texts = [f'{prefix}{value}" ends' for prefix, value, _ in PII_EXAMPLES]
    for (prefix, value, kind), result in zip(
        PII_EXAMPLES, pseudonymize_texts(spark, texts), strict=True
    ):
        (entity,) = result.entities
        surrogate = result.text[entity.start : entity.end]
        assert (entity.kind, result.text) == (kind, f'{prefix}{surrogate}" ends')
        assert surrogate != value
        assert shape(surrogate) == shape(value)
        if kind in ("ipv4", "ipv6"):
            ipaddress.ip_address(surrogate)
        assert kind != "card" or luhn_checksum(surrogate) == luhn_checksum(value)
        assert kind != "iban" or iban_checksum(surrogate) == 1


@pytest.mark.parametrize(
    ("person", "group", "surname"),
    [
        ("Emily Stone", ("latin", "female"), "[A-Z][a-z]{4}"),
        ("Klaus Müller", ("latin", "male"), "[A-Z][à-ü][a-z]{4}"),
        ("Ольга Петрова", ("cyrillic", "female"), "[А-Я][а-я]{3}ова"),
        ("Νικόλαος Παππάδης", ("greek", "male"), "[Α-Ω][ά-ώ]{5}ης"),
    ],
)
def test_name_surrogates_preserve_gender_script_and_coreference(
    spark, person, group, surname
):
    given, family = person.split()
    (result,) = pseudonymize_texts(spark, [f"{person} or {given} or {family.upper()}"])
    new_given, new_family = result.text.split()[:2]
    assert (
        result.text
        == f"{new_given} {new_family} or {new_given} or {new_family.upper()}"
    )
    assert new_given in set(GIVEN_NAMES[group].split()) - {given}
    assert new_family != family
    assert re.fullmatch(surname, new_family)


def test_surrogate_is_deterministic_per_entity_and_key(spark):
    texts = ["(212) 555-0147 or 212-555-0147", "212 555 0147"]
    two_mentions, one_mention = (
        re.sub(r"\D", "", result.text) for result in pseudonymize_texts(spark, texts)
    )
    assert two_mentions == 2 * one_mention
    assert pseudonymize_texts(spark, texts, "another key") != pseudonymize_texts(
        spark, texts
    )


@pytest.mark.parametrize("size", [1, 2, 4])
def test_pseudonymize_is_a_permutation_without_fixed_points(size):
    values = [f"{number:0{size}}" for number in range(10**size)]
    surrogates = [pseudonymize(b"key", "ssn", value) for value in values]
    assert sorted(surrogates) == values
    assert all(value != surrogate for value, surrogate in zip(values, surrogates))


@pytest.mark.parametrize("n_people", [12, 32])
def test_surrogates_do_not_collide_with_each_other_or_original_values(spark, n_people):
    names = GIVEN_NAMES["latin", "female"].split()[:n_people]
    (result,) = pseudonymize_texts(
        spark, [", ".join(f"{name} Stone" for name in names)]
    )
    surrogates = {person.split()[0] for person in result.text.split(", ")}
    assert len(surrogates) == len(names)
    assert surrogates.isdisjoint(names)


def test_replaces_corpus_pii_and_preserves_other_text(spark, corpus_dir):
    pii_pattern = re.compile(
        r"\S+@\S+com|\(\d{3}\) [\d-]{8}|(?:\d+\.){3}\d+|[0-9a-f]{16,}", re.I
    )
    pseudonymized = dict(
        collect_sorted_rows(jobs.surrogate_texts(spark, corpus_dir), "doc_id", "text")
    )
    docs = read_local_rows(corpus_dir, "documents")
    assert sum(pseudonymized[row["doc_id"]] != row["text"] for row in docs) > 20
    for row in docs:
        assert not any(
            value in pseudonymized[row["doc_id"]]
            for value in pii_pattern.findall(row["text"])
        )
        assert pii_pattern.sub("", pseudonymized[row["doc_id"]]) == pii_pattern.sub(
            "", row["text"]
        )


def test_handles_edge_case_rows(spark):
    long_text = "a" * 300_000 + " x" * 200_000 + " token='" + "0123456789" * 1000 + "'"
    texts = [None, "", NON_PII_TEXT, "_@_.org 1.2.3.4", "_@_.org 1.2.3.4", long_text]
    results = pseudonymize_texts(spark, texts)
    assert [tuple(result) for result in results[:3]] == [
        (text, []) for text in texts[:3]
    ]
    assert results[3] == results[4]
    assert len(results[5].text) == len(long_text)
    assert "0123456789" not in results[5].text
    assert not find_mentions(NON_PII_TEXT)
    assert pseudonymize_texts(spark, []) == []


def test_resolves_key_from_session_conf_or_corpus_content(spark):
    docs_df = create_documents_df(spark, [(1, "a"), (2, None)])
    modified_df = create_documents_df(spark, [(1, "b"), (2, None)])
    assert (
        resolve_surrogate_key(docs_df)
        == resolve_surrogate_key(docs_df.repartition(3))
        != resolve_surrogate_key(modified_df)
    )
    spark.conf.set(SURROGATE_KEY_CONF, KEY)
    try:
        assert resolve_surrogate_key(docs_df) == KEY
    finally:
        spark.conf.unset(SURROGATE_KEY_CONF)
