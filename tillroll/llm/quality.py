"""A quality classifier: ordinal regression with a cumulative logit link, trained on graded ratings.

A text's score is the dot product of its hashed features and a single weight vector. Ordered thresholds convert it to
`P(grade >= g) = sigmoid(score - threshold[g])`, and the expected grade is computed from these tail probabilities.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.ftrl import FtrlTrainer, SparseRows, sample_examples
from tillroll.llm.texts import (
    get_bytes_and_offsets,
    hash_strings,
    parent_indices,
    splitmix64_finalize,
    split_words,
    sanitize_text,
    with_text_columns,
)
from tillroll.operators.joins import fits_large_broadcast
from tillroll.workspace import materialize

MAX_EXAMPLES = 24_000
MAX_GRADES = 128
FEATURE_BITS = 20
TRAINER = FtrlTrainer(rate=3.0, l1=4.0, l2=0.01, batch_rows=32)

# Feature indices below this value hold form features (word shape, length, diversity); the rest hold word features.
_FORM_FEATURE_COUNT = 2**14
_FORM_SCALE, _WORD_SCALE = 3.0, 5.0
# Smoothing term added to the text length in term frequencies, so that no single word dominates a very short text.
_PRIOR_WORDS = 30
_STEM_LENGTHS = (3, 5, 7)
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
# Byte classes used to encode word shapes. All other bytes are lowercase letters or parts of non-ASCII characters.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"\"'()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
_RATING_BYTES = 256


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: `2 ** FEATURE_BITS` weights, the ascending grades, and the thresholds between adjacent grades."""

    grades: list[int]
    weights: np.ndarray
    thresholds: np.ndarray

    def predict(
        self, docs: DataFrame, min_grade: int, min_probability: float = 0.5
    ) -> DataFrame:
        """Add `expected_grade`, `tail_probability` (of `min_grade` or better) and `kept` (meets `min_probability`).

        Every row is scored on its full `text`, with null treated as empty. A model fitted without ratings predicts
        nulls and keeps every row. Existing columns with these three names are replaced.
        """
        if not self.grades:
            null_score = F.lit(None).cast("double")
            return docs.withColumns(
                {
                    "expected_grade": null_score,
                    "tail_probability": null_score,
                    "kept": F.lit(True),
                }
            )
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)
        grades = np.array(self.grades)
        bounds = np.concatenate([[-np.inf], self.thresholds, [np.inf]])

        def predict_batch(texts: pa.StringArray) -> dict[str, np.ndarray]:
            tail_probs = _sigmoid(
                text_features(texts).dot(broadcast_weights.value) - bounds
            )
            return {
                "expected_grade": grades[0] + tail_probs[:, 1:-1] @ np.diff(grades),
                "tail_probability": tail_probs[:, np.searchsorted(grades, min_grade)],
            }

        scored = with_text_columns(
            docs,
            {"expected_grade": "double", "tail_probability": "double"},
            lambda: predict_batch,
        )
        return scored.withColumn("kept", F.col("tail_probability") >= min_probability)


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    trainer: FtrlTrainer = TRAINER,
) -> QualityModel:
    """Fit a model on documents `(doc_id, text)` and ratings `(doc_id, grade)`, where a higher integer grade is better.

    Training uses a sample of at most `max_examples` distinct rated texts, stratified proportionally by grade.
    Ratings with nulls or unknown document ids are ignored, as are other columns. A document with several ratings gets
    the lowest. If only one grade occurs, it is always predicted; more than `MAX_GRADES` grades raise `ValueError`.
    """
    valid_ratings = (
        ratings.select("doc_id", F.col("grade").cast("int"))
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    doc_grades = materialize(
        valid_ratings.groupBy("doc_id").agg(F.min("grade").alias("grade"))
    )
    grade_counts = dict(
        sorted(doc_grades.groupBy("grade").count().take(MAX_GRADES + 1))
    )
    if len(grade_counts) > MAX_GRADES:
        raise ValueError(f"a model holds at most {MAX_GRADES} grades")
    if len(grade_counts) < 2:
        return QualityModel(
            list(grade_counts), np.zeros((2**FEATURE_BITS, 1), np.float32), np.zeros(0)
        )

    if fits_large_broadcast(
        docs.sparkSession, sum(grade_counts.values()) * _RATING_BYTES
    ):
        doc_grades = F.broadcast(doc_grades)
    label = F.array_position(F.lit(list(grade_counts)), F.col("grade")).cast("int") - 1
    labelled = (
        docs.select("doc_id", sanitize_text().alias("text"))
        .join(doc_grades, "doc_id")
        .withColumn("label", label)
    )
    examples = sample_examples(
        labelled, list(grade_counts.values()), max_examples, balanced=False
    )
    weights, steps = trainer.fit(
        examples,
        text_features,
        (2**FEATURE_BITS, 1),
        len(grade_counts) - 1,
        cumulative_link_slopes,
    )
    return QualityModel(list(grade_counts), weights, ordered_thresholds(steps))


def text_features(texts: pa.StringArray) -> SparseRows:
    """Extract hashed word frequencies and form features: word shape unigrams and bigrams, length and lexical diversity.

    Frequencies are square-root scaled, which boosts rare words and gives long and short texts similar vector norms.
    Words are counted once per text and their stems on every occurrence, so the model generalizes to unseen inflections.
    A word shape encodes the character classes in a word and whether it repeats the previous word.
    """
    vocab, word_ids, offsets = split_words(texts)
    row_keys = parent_indices(offsets).astype(np.uint64) << FEATURE_BITS
    word_counts = np.diff(offsets)
    normalized = pc.utf8_lower(pc.utf8_trim(vocab, _PUNCTUATION))
    word_keys = np.sort(
        row_keys | _word_feature_indices(hash_strings(normalized))[word_ids]
    )
    word_keys = np.delete(word_keys, np.flatnonzero(word_keys[1:] == word_keys[:-1]))
    word_lengths = pc.utf8_length(normalized).to_numpy()[word_ids]
    stem_keys = []
    for stem_length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(normalized, 0, stem_length).dictionary_encode()
        has_suffix = word_lengths > stem_length
        stem_features = _word_feature_indices(
            splitmix64_finalize(hash_strings(stems.dictionary))
        )[stems.indices.to_numpy()]
        stem_keys.append(row_keys[has_suffix] | stem_features[word_ids[has_suffix]])

    shapes = _encode_word_shapes(vocab)[word_ids]
    same_text = row_keys[1:] == row_keys[:-1]
    shapes[1:] |= (same_text & (word_ids[1:] == word_ids[:-1])).astype(np.uint64) << 16
    diversity = np.bincount(
        (word_keys >> FEATURE_BITS).astype(np.int64), minlength=len(texts)
    ) / np.maximum(word_counts, 1)
    text_keys = np.arange(len(texts), dtype=np.uint64) << FEATURE_BITS
    form_features = [
        (row_keys, shapes),
        (row_keys[1:][same_text], (shapes[:-1] << 17 | shapes[1:])[same_text]),
        (text_keys, 2 * np.log2(1 + word_counts)),
        (text_keys, 10 * diversity),
    ]
    form_keys = [
        keys
        | splitmix64_finalize(codes.astype(np.uint64) << 2 | group)
        % (_FORM_FEATURE_COUNT // 2)
        + group // 2 * (_FORM_FEATURE_COUNT // 2)
        for group, (keys, codes) in enumerate(form_features)
    ]
    counts = SparseRows.counted(
        np.concatenate([word_keys, *stem_keys, *form_keys]), len(texts), FEATURE_BITS
    )
    is_shape = counts.columns < _FORM_FEATURE_COUNT // 2
    is_word = counts.columns >= _FORM_FEATURE_COUNT
    sqrt_freqs = np.sqrt(
        counts.values
        / (
            np.maximum(word_counts, 1)[parent_indices(counts.offsets)]
            + _PRIOR_WORDS * is_word
        )
    )
    return replace(
        counts,
        values=np.select(
            [is_shape, is_word],
            [_FORM_SCALE * sqrt_freqs, _WORD_SCALE * sqrt_freqs],
            1.0,
        ),
    )


def ordered_thresholds(steps: np.ndarray) -> np.ndarray:
    """Convert parameters to ascending thresholds: the first is used as is, and each later one adds its softplus."""
    steps = steps.ravel().astype(float)
    return np.cumsum(np.append(steps[0], np.logaddexp(0, steps[1:])))


def cumulative_link_slopes(
    scores: np.ndarray, labels: np.ndarray, steps: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of `-log(P(grade >= label) - P(grade > label))` w.r.t. scores and threshold parameters."""
    bounds = np.concatenate([[-np.inf], ordered_thresholds(steps), [np.inf]])
    lower, upper = bounds[labels], bounds[labels + 1]
    p_below = _sigmoid(lower - scores[:, 0])
    p_above = _sigmoid(scores[:, 0] - upper)
    gap_term = np.exp(lower - upper) / -np.expm1(lower - upper)
    bound_grads = np.bincount(labels, p_below + gap_term, len(bounds)) - np.bincount(
        labels + 1, p_above + gap_term, len(bounds)
    )
    step_grads = np.cumsum(bound_grads[-2:0:-1])[::-1] * np.append(
        1, _sigmoid(steps[1:, 0])
    )
    return (p_above - p_below)[:, None], step_grads[:, None]


def _word_feature_indices(hashes: np.ndarray) -> np.ndarray:
    return _FORM_FEATURE_COUNT + hashes % (2**FEATURE_BITS - _FORM_FEATURE_COUNT)


def _encode_word_shapes(words: pa.StringArray) -> np.ndarray:
    """Encode each word as a bitmask: one bit for its first byte's class, and one per class among the other bytes."""
    class_lookup = np.ones(256, np.uint16)
    for bit, class_bytes in enumerate(_BYTE_CLASSES, 1):
        class_lookup[list(class_bytes)] = 1 << bit
    data, offsets = get_bytes_and_offsets(words)
    class_bits = class_lookup[data]
    non_empty = np.diff(offsets) > 0
    starts = offsets[:-1][non_empty]
    shapes = np.zeros(len(words), np.uint64)
    class_bits[starts] <<= 8
    shapes[non_empty] = np.bitwise_or.reduceat(class_bits, starts)
    return shapes


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
