import math
import zlib
from collections import Counter

import pytest

from fleetprint.llm import jobs
from fleetprint.llm.language import UNSEEN_FREQUENCY, LanguageModel
from fleetprint.sources.tables import create_local_df
from tests.llm.support import (
    create_documents_df,
    read_local_rows,
    generate_words,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

# Training samples for two synthetic languages.
SAMPLES = {
    "aa": generate_words(0, 300, "ba ke di mo lu"),
    "bb": generate_words(1, 300, "ba ko stry mü lu"),
}


def fit(spark, rows, **options):
    training_df = with_clashing_columns(
        create_local_df(spark, rows, "lang string, text string")
    )
    return LanguageModel.fit(training_df, **options)


def identify(spark, model, texts):
    predictions_df = create_documents_df(spark, enumerate(texts)).select(
        "doc_id", model.identify("text")
    )
    return [tuple(prediction) for _, prediction in collect_sorted_rows(predictions_df)]


def features(word, order):
    padded = f" {word} " if order > 1 else word
    return (
        [padded[k : k + order] for k in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def brute_force_language_scores(word):
    """Return each language's mean log frequency at the first backoff order with known features."""
    for order in (0, 5, 4, 3, 2, 1):
        counts = [
            Counter(f for w in text for f in features(w, order))
            for text in SAMPLES.values()
        ]
        if known_features := [
            f for f in features(word, order) if any(f in count for count in counts)
        ]:
            log_freqs = [
                [math.log(c[f] / c.total() or UNSEEN_FREQUENCY) for f in known_features]
                for c in counts
            ]
            return [sum(values) / len(known_features) for values in log_freqs]


def test_unknown_words_back_off_to_shorter_ngrams(spark):
    model = fit(spark, [(lang, " ".join(words)) for lang, words in SAMPLES.items()])
    words = [
        SAMPLES["aa"][0],
        "balu",
        "balubalubalu",
        "xbalx",
        "xbax",
        "xux",
        "xüx",
        "kk",
    ]
    for word, (language, score) in zip(
        words, identify(spark, model, words), strict=True
    ):
        aa_score, bb_score = brute_force_language_scores(word)
        assert language == ("aa" if aa_score >= bb_score else "bb")
        assert score == pytest.approx(1 / (1 + math.exp(-abs(aa_score - bb_score))))


def test_held_out_accuracy(spark, corpus_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_local_rows(corpus_dir, "documents")
    }
    rows = jobs.language_predictions(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_handles_edge_case_rows(spark):
    rows = [
        (lang, " ".join(text[k : k + 10]))
        for lang, text in SAMPLES.items()
        for k in range(90)
    ]
    rows += [(None, "zzz"), ("cc", None), ("dd", ""), ("ee", "1 2 3"), rows[0]]
    model = fit(spark, rows, max_documents=40)
    assert model.languages == ["aa", "bb"]
    bb_with_aa_prefix = SAMPLES["aa"] * 100 + SAMPLES["bb"] * 900
    texts = [None, "", "12 + 3 \u0301", "привет мир", bb_with_aa_prefix]
    assert identify(spark, model, texts) == [*[("und", 0)] * 3, ("aa", 0), ("bb", 1)]


def test_breaks_ties_alphabetically_by_language(spark):
    assert identify(spark, fit(spark, [("y", "same"), ("x", "same")]), ["Same"]) == [
        ("x", 0.5)
    ]


def test_model_fit_on_empty_table_predicts_undetermined(spark):
    model = fit(spark, [])
    assert identify(spark, model, []) == []
    assert identify(spark, model, ["text"]) == [("und", 0)]
