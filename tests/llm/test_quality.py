import numpy as np
import pytest

from fleetprint.llm import jobs
from fleetprint.llm.labellers import LabelModel
from fleetprint.llm.quality import QualityModel
from fleetprint.llm.tables import read_corpus_table
from tests.llm.support import create_documents_df, read_local_rows
from tests.support import collect_sorted_rows


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.8])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((50_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.6
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    np.testing.assert_allclose(
        [model.prior, *model.accuracies], [0.7, *accuracies], atol=0.015
    )


def test_scores_agree_with_held_out_labels(spark, corpus_dir):
    labels_df = read_corpus_table(spark, corpus_dir, "labels")
    scored_pdf = (
        jobs.quality_scores(spark, corpus_dir).join(labels_df, "doc_id").toPandas()
    )
    assert scored_pdf.score.between(0, 1).all()
    assert scored_pdf.kept[scored_pdf.quality == 1].mean() >= 0.99
    assert scored_pdf.kept[scored_pdf.quality == 0].mean() <= 0.05


def test_handles_edge_case_rows(spark, corpus_dir):
    corpus = [
        (row["doc_id"], row["text"]) for row in read_local_rows(corpus_dir, "documents")
    ]
    clean_text = (
        "It was late in the day, and the road to the farm was still wet. We went on."
    )
    edge_cases = [
        None,
        "",
        " \n",
        clean_text,
        clean_text,
        clean_text + " BUY$$$ NOW!!" * 100_000,
    ]
    docs_df = create_documents_df(spark, corpus + [(None, text) for text in edge_cases])
    model = QualityModel.fit(docs_df, max_rows=400)
    scored_df = create_documents_df(spark, enumerate(edge_cases)).select(
        "doc_id", model.score("text")
    )
    scores = [score for _, score in collect_sorted_rows(scored_df)]
    assert scores[:3] == [0, 0, 0]
    assert scores[3] == scores[4] > 0.5 > scores[5]
    assert min(model.accuracies.values()) > 0.7


def test_model_fit_on_empty_table_returns_neutral_score(spark):
    score_col = QualityModel.fit(create_documents_df(spark, [])).score("text")
    assert create_documents_df(spark, []).select(score_col).count() == 0
    assert create_documents_df(spark, [(1, "Some text.")]).select(score_col).first()[
        0
    ] == pytest.approx(0.5)
