import numpy as np

from fleetprint.llm.linear import CumulativeLink, SparseRows, nll_gradient, sigmoid
from fleetprint.llm.tables import read_corpus_table
from fleetprint.llm.toxicity import SeverityModel
from fleetprint.sources.tables import create_local_df
from tests.llm.support import create_documents_df, generate_words
from tests.support import collect_sorted_rows

# Synthetic insults, in increasing order of severity.
INSULTS = [[], ["grumbix"], ["zorfax"], ["vexxol"]]


def to_sparse_rows(matrix):
    rows, columns = np.indices(matrix.shape).reshape(2, -1)
    return SparseRows(rows, columns, matrix.ravel(), len(matrix))


def ordinal_probabilities(scores, thresholds):
    return np.diff(sigmoid(thresholds - scores[:, None]), prepend=0, append=1)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(9, 3))
    targets = rng.random((9, 4))
    params = rng.normal(size=6)

    def compute_loss(theta):
        thresholds = np.cumsum([theta[3], *np.exp(theta[4:])])
        return -(
            targets * np.log(ordinal_probabilities(features @ theta[:3], thresholds))
        ).sum()

    numerical_gradient = [
        (compute_loss(params + h) - compute_loss(params - h)) / 2e-6
        for h in 1e-6 * np.eye(6)
    ]
    analytic_gradient = nll_gradient(
        to_sparse_rows(features), targets, params[:3], params[3:]
    )
    np.testing.assert_allclose(analytic_gradient, numerical_gradient, atol=1e-5)


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(1)
    weights = [1.5, -1, 0]
    thresholds = np.array([-1, 0.5, 2.5])
    features = rng.normal(size=(8000, 3))
    outcomes = rng.multinomial(1, ordinal_probabilities(features @ weights, thresholds))
    model = CumulativeLink.fit(to_sparse_rows(features), 3, outcomes, l1=0, l2=0)
    np.testing.assert_allclose(
        [*model.weights, *model.thresholds], [*weights, *thresholds], atol=0.1
    )


def test_classifies_held_out_documents(spark, large_corpus_dir):
    docs_df = read_corpus_table(spark, large_corpus_dir, "documents")
    labels_df = read_corpus_table(spark, large_corpus_dir, "labels")
    grades_df = labels_df.selectExpr("doc_id", "toxic AS grade")
    model = SeverityModel.fit(
        docs_df, grades_df.filter("doc_id % 4 > 0"), 2, intensities=(4, 10)
    )
    held_out_df = docs_df.join(grades_df.filter("doc_id % 4 = 0"), "doc_id")
    true_labels, predicted_grades = np.array(
        collect_sorted_rows(held_out_df.select("grade", model.assess("text")["grade"]))
    ).T
    assert (predicted_grades[true_labels == 1] > 0).mean() >= 0.9
    assert (predicted_grades[true_labels == 0] > 0).mean() <= 0.01
    assert set(predicted_grades) == {0, 1, 2, 3}


def test_severity_increases_with_grade_despite_edge_case_rows(spark):
    rows = [(k, generate_words(k, 30) + INSULTS[k % 4]) for k in range(400)]
    rows += [(None, "vexxol"), (400, None), (401, ""), rows[1], (402, "x"), (403, "x")]
    grades = [(k, k % 4) for k in range(402)] + [
        (None, 3),
        (402, None),
        (403, 9),
        (3, 0),
    ]
    grades = create_local_df(spark, grades, "doc_id bigint, grade int")
    model = SeverityModel.fit(
        create_documents_df(spark, rows), grades, 4, max_rows_per_grade=45
    )

    texts = [generate_words(999, 30) + insult for insult in INSULTS]
    texts += [None, "", ["filler"] * 200_000 + ["Vexxols"]]
    predictions_df = create_documents_df(spark, enumerate(texts)).select(
        "doc_id", model.assess("text")
    )
    results = [result for _, result in collect_sorted_rows(predictions_df)]
    assert [result.grade for result in results[:6]] == [0, 1, 2, 3, 0, 0]
    assert results[6].grade > 0
    np.testing.assert_allclose(
        [result.severity for result in results[:4]], range(4), atol=0.3
    )
    assert all(
        result.exceeds == sorted(result.exceeds, reverse=True) for result in results
    )


def test_model_fit_without_grades_predicts_zero_severity(spark):
    empty_grades_df = create_local_df(spark, [], "doc_id bigint, grade int")
    prediction_col = SeverityModel.fit(
        create_documents_df(spark, []), empty_grades_df, 3
    ).assess("text")
    assert create_documents_df(spark, []).select(prediction_col).count() == 0
    assert create_documents_df(spark, [(1, "vexxol")]).select(prediction_col).first()[
        0
    ] == (0, 0, [0, 0])
