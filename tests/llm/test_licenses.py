import re
import string

import pyarrow as pa
import pyarrow.parquet as pq

from fleetprint.llm import jobs
from fleetprint.llm.license_templates import NOTICES
from fleetprint.llm.licenses import WORD_PATTERN, scan_licenses
from tests.llm.support import (
    assert_runs_in_the_jvm,
    create_documents_df,
    read_local_rows,
)
from tests.support import get_query_plan, collect_sorted_rows

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
BSD = next(notice.text for notice in NOTICES if notice.label == "bsd")
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force(text):
    words = re.findall(WORD_PATTERN, (text or "").translate(ASCII_LOWER))
    occurrences = [
        (k, label)
        for phrase, label in PHRASES.items()
        for k in range(len(words))
        if words[k : k + len(phrase.split())] == phrase.split()
    ]
    starts = [k for k, _ in occurrences]
    labels = ",".join(sorted({label for _, label in occurrences}))
    return (
        len(words),
        len(occurrences),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def matches(spark, texts):
    scanned_df = scan_licenses(create_documents_df(spark, enumerate(texts)), NOTICES)
    return [doc_matches for *_, doc_matches in collect_sorted_rows(scanned_df)]


def test_detected_phrases_match_brute_force(spark, corpus_dir, tmp_path):
    texts = [row["text"] for row in read_local_rows(corpus_dir, "documents")]
    texts += [
        None,
        "",
        "...",
        "cc",
        "by cc",
        "CC-BY cc_by\ncc cc by by",
        "cc by",
        "écc by",
    ]
    texts += [
        "ALL RİGHTS RESERVED",
        "rights reserved",
        "all rights",
        "all  rights\x00reserved",
    ]
    texts += ["word " * 200_000 + "General Public License", "cc by " * 3000]
    docs = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(docs, tmp_path / "documents.parquet")

    rows = sorted(jobs.license_summary(spark, str(tmp_path)).collect())
    assert [row[1:6] for row in rows] == list(map(brute_force, texts))
    assert all(
        set(row.base_labels.split(",")) <= {*row.labels.split(","), ""} for row in rows
    )
    assert all(0 < row.score <= 1 if row.labels else row.score == 0 for row in rows)
    expected = {"mit", "apache-2.0", "gpl,gpl-3.0", "cc-by,cc-by-nc-4.0"}
    assert expected <= {row.labels for row in rows}


def test_each_notice_matches_only_its_own_label(spark):
    results = matches(
        spark, [f"Some text. {notice.text.upper()}. More text." for notice in NOTICES]
    )
    assert [{match.label for match in doc_matches} for doc_matches in results] == [
        {n.label} for n in NOTICES
    ]
    assert all(
        (k, NOTICES[k].label, 2, 1.0) in doc_matches
        for k, doc_matches in enumerate(results)
    )


def test_tolerates_minor_edits_but_requires_exact_key_phrases(spark):
    edited = BSD.replace("modification", "any changes").replace("following", "listed")
    negated = BSD.replace("are permitted", "are not permitted")
    fragmented = BSD.replace(",", ", and so on" * 9).replace("provided", "so on " * 9)
    results = matches(spark, [edited, negated, fragmented, f"{BSD}. {BSD}"])
    assert [len(doc_matches) for doc_matches in results] == [1, 0, 0, 2]
    assert 0.7 <= results[0][0].coverage < 1


def test_scans_every_row_without_a_shuffle(spark):
    scanned_df = scan_licenses(
        create_documents_df(spark, [(None, BSD), (1, BSD), (1, BSD), (1, None)])
    )
    assert sorted(len(row.matches) for row in scanned_df.collect()) == [0, 1, 1, 1]
    assert_runs_in_the_jvm(scanned_df)
    assert "Exchange" not in get_query_plan(scanned_df)
    assert scan_licenses(create_documents_df(spark, [])).count() == 0
