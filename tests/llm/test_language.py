from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tillroll.llm import inputs, language, queries

# Three synthetic languages with overlapping syllables.
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "nu"),
    "bb": ("ka", "zé", "mi", "rü"),
    "cc": ("ka", "да", "не", "lo"),
}


def make_labelled_docs(count: int, num_words: int, first: int = 0) -> list[tuple]:
    codes = list(SYLLABLES)
    return [
        (i, generate_text(i, num_words, SYLLABLES[codes[i % 3]]), codes[i % 3])
        for i in range(first, first + count)
    ]


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    predictions = queries.language_id(spark, sample_dir).join(
        inputs.documents(spark, sample_dir), "doc_id"
    )
    rows = predictions.select("held_out", "lang", "lang_pred").collect()
    held_out_correct = [row.lang == row.lang_pred for row in rows if row.held_out]
    assert (
        0.2 < len(held_out_correct) / len(rows) < 0.3
        and np.mean(held_out_correct) > 0.98
    )


def test_ngrams_are_counted_per_document(spark):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + ["abab", "abab"]
    counts = language.count_ngrams(pa.array(texts))
    for text, start, stop in zip(texts, counts.offsets, counts.offsets[1:]):
        padded = f" {text.lower()}  "
        expected = Counter(
            padded[i : i + size] for i in range(len(padded) - 2) for size in (1, 2, 3)
        )
        assert sorted(counts.values[start:stop]) == sorted(expected.values())
    frequencies = language.compute_document_frequencies(
        documents(spark, enumerate(texts)).repartition(3)
    )
    assert (
        frequencies == np.bincount(counts.columns, minlength=len(frequencies))
    ).all()


def test_long_text_ngram_counts_are_independent_of_batching():
    text = generate_text(1, 100_000)
    single = language.count_ngrams(pa.array([text]))
    batched = language.count_ngrams(pa.array([text, ""]))
    assert np.array_equal(single.columns, batched.columns[: batched.offsets[1]])
    assert np.array_equal(single.values, batched.values[: batched.offsets[1]])


def test_handles_edge_cases_and_does_not_truncate_long_text(spark):
    training = make_labelled_docs(90, 30)
    docs = documents(
        spark,
        [
            *training,
            *training[:5],
            (100, None, "dd"),
            (101, "1 2", "dd"),
            (None, "kalo", None),
        ],
    )
    model = language.fit_language_model(with_conflicting_columns(docs, "draw", "shard"))
    assert model.languages == ["aa", "bb", "cc"]
    assert np.array_equal(
        model.weights, language.fit_language_model(docs.repartition(5)).weights
    )

    long_text = generate_text(1, 20_000, SYLLABLES["aa"][:2]) + generate_text(
        2, 200_000, SYLLABLES["bb"]
    )
    rows = [
        (0, None),
        (1, ""),
        (2, "12 ?! 🙂"),
        (3, long_text, "aa"),
        (4, "ДАНЕ НЕДА"),
        (4, "ДАНЕ НЕДА"),
    ]
    predictions = model.predict(
        with_conflicting_columns(documents(spark, rows), "score")
    ).select("doc_id", "lang_pred", "score")
    actual = sorted(predictions.collect())
    assert actual[:3] == [(0, "und", 0), (1, "und", 0), (2, "und", 0)]
    assert [row.lang_pred for row in actual[3:]] == ["bb", "cc", "cc"]


def test_scores_are_calibrated_on_short_ambiguous_texts(spark):
    model = language.fit_language_model(documents(spark, make_labelled_docs(6000, 2)))
    rows = model.predict(
        documents(spark, make_labelled_docs(3000, 2, first=6000))
    ).collect()
    correct, scores = np.array(
        [(row.lang == row.lang_pred, row.score) for row in rows]
    ).T
    assert 0.85 < correct.mean() < 0.99 and scores.mean() == pytest.approx(
        correct.mean(), abs=0.02
    )
    assert scores[scores < 0.8].mean() == pytest.approx(
        correct[scores < 0.8].mean(), abs=0.15
    )


def test_handles_empty_and_single_label_training_sets(spark):
    docs = documents(spark, [(1, "kalo", "aa")])
    for training, expected in (docs.limit(0), ("und", 0)), (docs, ("aa", 1)):
        model = language.fit_language_model(training)
        assert model.predict(docs).select("lang_pred", "score").collect() == [expected]
        assert model.predict(docs.limit(0)).collect() == []
