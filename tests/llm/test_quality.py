import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    frame,
    generate_text,
    with_conflicting_columns,
)
from tillroll.llm import inputs, quality, queries

RATING_FIELDS = {"doc_id": pa.int64(), "grade": pa.int32()}
GRADES = (1, 2, 4, 5)


def generate_rated_text(seed: int) -> str:
    """Generate synthetic text with one additional quality keyword per grade level."""
    return " ".join(
        [generate_text(seed, 40), *("clear", "sourced", "thorough")[: seed % 4]]
    )


def test_ordinal_loss_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    params = rng.normal(size=11)
    labels = np.arange(8) % 4

    def loss(values: np.ndarray) -> float:
        bounds = np.array([-50, *quality.ordered_thresholds(values[8:]), 50])
        tail_probs = [
            1 / (1 + np.exp(bounds[labels + offset] - values[:8])) for offset in (0, 1)
        ]
        return -np.log(tail_probs[0] - tail_probs[1]).sum()

    numerical_grads = [
        (loss(params + delta) - loss(params - delta)) / 2e-6
        for delta in np.eye(11) * 1e-6
    ]
    analytic_grads = quality.cumulative_link_slopes(
        params[:8, None], labels, params[8:, None]
    )
    assert np.concatenate(analytic_grads).ravel() == pytest.approx(
        numerical_grads, abs=1e-5
    )


def test_predicts_held_out_grades_and_scores_edge_case_rows(spark):
    edge_texts = [*EDGE_CASE_TEXTS, generate_text(0, 300_000)]
    rows = [
        *((i, generate_rated_text(i)) for i in range(600)),
        *enumerate(edge_texts, 1000),
        (0, generate_rated_text(0)),
        (None, "clear"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "grade", "kept")
    ratings = [
        *((i, GRADES[i % 4]) for i in range(400)),
        (0, 5),
        (1, None),
        (None, 1),
        (9999, 7),
    ]
    model = quality.fit_quality_model(
        docs, with_conflicting_columns(frame(spark, ratings, RATING_FIELDS), "text")
    )
    assert model.grades == list(GRADES) and (np.diff(model.thresholds) > 0).all()

    actual = (
        model.predict(docs, min_grade=3)
        .select("doc_id", "expected_grade", "tail_probability", "kept")
        .collect()
    )
    assert len(actual) == len(rows)
    assert all(
        1 <= row.expected_grade <= 5 and 0 <= row.tail_probability <= 1
        for row in actual
    )
    by_id = {row.doc_id: row for row in actual}
    assert by_id[1000][1:] == by_id[1001][1:]
    assert (
        np.mean([abs(by_id[i].expected_grade - GRADES[i % 4]) for i in range(400, 600)])
        < 0.1
    )
    assert all(by_id[i].kept == (GRADES[i % 4] >= 3) for i in range(400, 600))


def test_rejects_unseen_inflections_of_toxic_word(spark):
    # The synthetic insults share a stem. Every suffix is unique, so whole-word features cannot generalize.
    rows = [
        (i, f"{generate_text(i, 40)} {'Grümbo' if i % 4 == 0 else 'Felda'}{i:x}o")
        for i in range(600)
    ]
    docs = documents(spark, rows)
    ratings = [(i, int(i % 4 != 0)) for i in range(400)]
    model = quality.fit_quality_model(docs, frame(spark, ratings, RATING_FIELDS))
    rejected_df = model.predict(docs.where("doc_id >= 400"), min_grade=1).where(
        "NOT kept"
    )
    assert {row.doc_id for row in rejected_df.collect()} == set(range(400, 600, 4))


def test_text_features_are_independent_of_batching():
    texts = pa.array([*EDGE_CASE_TEXTS[1:], generate_text(0, 200), "!!! ..."])
    batch_features = quality.text_features(texts)
    for i, (start, stop) in enumerate(
        zip(batch_features.offsets, batch_features.offsets[1:])
    ):
        row_features = quality.text_features(texts[i : i + 1])
        assert (
            row_features.columns.tolist() == batch_features.columns[start:stop].tolist()
        )
        assert row_features.values == pytest.approx(batch_features.values[start:stop])


def test_drops_low_quality_and_keeps_clean_held_out_documents(spark, sample_dir):
    labels = inputs.labels(spark, sample_dir)
    graded = queries.with_grades(
        inputs.documents(spark, sample_dir), labels.where("doc_id % 3 != 0")
    )
    held_out = graded.join(labels.where("doc_id % 3 = 0 AND toxic = 0"), "doc_id")
    keep_rates = dict(
        held_out.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[0] < 0.1 and keep_rates[1] > 0.97


def test_drops_toxic_held_out_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    labels = inputs.labels(spark, data_dir)
    graded = queries.with_grades(
        inputs.documents(spark, data_dir), labels.where("doc_id % 3 != 0")
    )
    held_out = graded.join(labels.where("doc_id % 3 = 0 AND quality = 1"), "doc_id")
    keep_rates = dict(
        held_out.selectExpr("toxic", "int(kept) AS kept")
        .groupBy("toxic")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] < 0.05 and keep_rates[0] > 0.99


@pytest.mark.parametrize(
    "ratings, expected",
    [([], (None, None, True)), ([(1, 2)], (2, 1, True)), ([(1, 0)], (0, 0, False))],
)
def test_handles_fewer_than_two_grades(spark, ratings, expected):
    docs = documents(spark, [(1, "kalo")])
    model = quality.fit_quality_model(docs, frame(spark, ratings, RATING_FIELDS))
    assert model.predict(docs, 1).select(
        "expected_grade", "tail_probability", "kept"
    ).collect() == [expected]
    assert model.predict(docs.limit(0), 1).collect() == []
