"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams, then calibration."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.llm.ftrl import FtrlTrainer, SparseRows, sample_examples
from tillroll.llm.texts import iter_chunks, sanitize_text, with_text_columns
from tillroll.operators.skew import array_literal

UNDETERMINED = "und"
MAX_EXAMPLES = 20_000
MAX_LANGUAGES = 256
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 17
TRAINER = FtrlTrainer(rate=2.0, l1=0.01, l2=0.01, smoothing=0.1)

_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(1 / 8, 8, 97)
_CHUNK_BYTES = 2**17


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier with `2 ** FEATURE_BITS` weights per language, regardless of corpus size."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    biases: np.ndarray
    temperature: float = 1.0

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred` and its calibrated probability `score` to every row, using only its full `text`.

        A text that is null or has no letters gets `und` with score 0, as does every text if the model has no languages.
        Ties resolve to the first language in code point order. Existing columns with these two names are replaced.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(self))
        schema = {"lang_pred": "string", "score": "double"}
        return with_text_columns(
            docs,
            schema,
            lambda: LanguageModel(**broadcast_model.value)._classify,
            _CHUNK_BYTES,
        )

    def logits(self, texts: pa.StringArray) -> np.ndarray:
        return _tf_idf(self.idf, texts).dot(self.weights) + self.biases

    def _classify(self, texts: pa.StringArray) -> dict[str, pa.Array | np.ndarray]:
        labels = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            probs = np.exp(_log_softmax(self.logits(texts) / self.temperature))
            has_letter = np.array(
                [any(map(str.isalpha, text)) for text in texts.to_pylist()]
            )
            labels[has_letter], scores[has_letter] = probs[has_letter].argmax(
                axis=1
            ), probs[has_letter].max(axis=1)
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(labels),
            "score": scores,
        }


def fit_language_model(
    docs: DataFrame, max_examples: int = MAX_EXAMPLES, trainer: FtrlTrainer = TRAINER
) -> LanguageModel:
    """Fit a model on rows with a non-null `lang` and at least one letter in `text`; other columns are ignored.

    Document frequencies are counted over all these rows. The weights are fitted on a sample of at most `max_examples`
    distinct rows, a fifth of which is held out to calibrate the temperature. With no eligible rows, the model has no
    languages. More than `MAX_LANGUAGES` languages raises `ValueError`.
    """
    labelled = docs.select(sanitize_text().alias("text"), F.col("lang").cast("string"))
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    lang_counts = dict(sorted(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)))
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    if not lang_counts:
        return LanguageModel([], np.zeros(0), np.zeros(0), np.zeros(0))

    idf = (
        np.log(
            (1 + sum(lang_counts.values()))
            / (1 + compute_document_frequencies(labelled))
        )
        + 1
    ).astype(np.float32)
    label = (
        F.array_position(array_literal(lang_counts, StringType()), F.col("lang")).cast(
            "int"
        )
        - 1
    )
    label_counts = list(lang_counts.values())
    examples = sample_examples(
        labelled.withColumn("label", label), label_counts, max_examples, balanced=True
    )
    holdout_labels = [
        label
        for label, count in enumerate(label_counts)
        if count >= _CALIBRATION_STRIDE
    ]
    is_holdout = (F.col("place") % _CALIBRATION_STRIDE == 0) & F.col("label").isin(
        holdout_labels
    )
    shape = len(idf), len(lang_counts)
    weights, biases = trainer.fit(
        examples.where(~is_holdout), partial(_tf_idf, idf), shape, 1, _softmax_gradients
    )
    model = LanguageModel(list(lang_counts), idf, weights, biases)
    return replace(
        model, temperature=_calibrate_temperature(model, examples.where(is_holdout))
    )


def compute_document_frequencies(docs: DataFrame) -> np.ndarray:
    """Count the rows whose `text` contains each hashed n-gram. Each task emits one batch of partial counts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(2**FEATURE_BITS, np.int64)
        for batch in batches:
            for texts in iter_chunks(batch["text"], _CHUNK_BYTES):
                np.add.at(totals, count_ngrams(texts).columns, 1)
        yield pa.record_batch(
            {"gram": np.flatnonzero(totals), "texts": totals[totals > 0]}
        )

    partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_partition, "gram bigint, texts bigint"
    )
    ngrams, counts = (
        partial_counts.groupBy("gram").agg(F.sum("texts")).toArrow().columns
    )
    return np.bincount(ngrams.to_numpy(), counts.to_numpy(), 2**FEATURE_BITS)


def count_ngrams(texts: pa.StringArray) -> SparseRows:
    """Count each text's hashed code point n-grams, after lower-casing it and padding it with spaces."""
    padded = [
        f" {text}{' ' * (MAX_NGRAM_LENGTH - 1)}"
        for text in pc.utf8_lower(texts).to_pylist()
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    if len(texts) == 1:
        # A long text arrives in a batch of its own, and is counted chunk by chunk.
        chunks = (
            code_points[i : i + _CHUNK_BYTES + MAX_NGRAM_LENGTH - 1]
            for i in range(0, len(code_points), _CHUNK_BYTES)
        )
        totals = sum(
            np.bincount(_hash_ngrams(chunk).ravel(), minlength=2**FEATURE_BITS)
            for chunk in chunks
        )
        columns = np.flatnonzero(totals)
        return SparseRows(
            np.array([0, len(columns)]), columns, totals[columns].astype(np.float32)
        )

    lengths = np.array([len(text) for text in padded])
    cell_dtype = np.uint32 if len(texts) << FEATURE_BITS < 2**32 else np.uint64
    row_prefixes = np.repeat(
        np.arange(len(texts), dtype=cell_dtype) << FEATURE_BITS, lengths
    )
    cells = row_prefixes[: 1 - MAX_NGRAM_LENGTH] | _hash_ngrams(code_points)
    # N-grams that start in the trailing padding would cross into the next text. Move them to a discarded sentinel row.
    padding_positions = (
        np.cumsum(lengths)[:-1, None] - np.arange(1, MAX_NGRAM_LENGTH)
    ).ravel()
    cells[:, padding_positions] = len(texts) << FEATURE_BITS
    counts = SparseRows.counted(cells.ravel(), len(texts), FEATURE_BITS)
    return SparseRows(
        counts.offsets,
        counts.columns[: counts.offsets[-1]],
        counts.values[: counts.offsets[-1]],
    )


def _hash_ngrams(code_points: np.ndarray) -> np.ndarray:
    """Hash the n-grams of each length, at every start position where the longest n-gram fits."""
    num_windows = max(len(code_points) - MAX_NGRAM_LENGTH + 1, 0)
    columns = np.empty((MAX_NGRAM_LENGTH, num_windows), np.uint32)
    hashes = np.ones(num_windows, np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (
            hashes ^ hashes >> 15 ^ code_points[offset : offset + num_windows]
        ) * np.uint32(0x9E3779B1)
        np.right_shift(hashes, 32 - FEATURE_BITS, out=columns[offset])
    return columns


def _tf_idf(idf: np.ndarray, texts: pa.StringArray) -> SparseRows:
    """Compute L2-normalised TF-IDF vectors with logarithmic term frequencies."""
    counts = count_ngrams(texts)
    values = (1 + np.log(counts.values)) * idf[counts.columns]
    norms = np.sqrt(counts.row_sums(values**2)).astype(np.float32)
    return replace(counts, values=values / np.repeat(norms, np.diff(counts.offsets)))


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def _softmax_gradients(
    scores: np.ndarray, labels: np.ndarray, biases: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    errors = np.exp(_log_softmax(scores + biases))
    errors[np.arange(len(labels)), labels] -= 1
    return errors, errors.sum(axis=0, keepdims=True)


def _calibrate_temperature(model: LanguageModel, holdout: DataFrame) -> float:
    """Return the temperature that minimises log loss on the holdout set.

    A weak prior keeps it near 1 when the holdout set is small or perfectly classified.
    """

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = np.vstack(
                [
                    model.logits(texts)
                    for texts in iter_chunks(batch["text"], _CHUNK_BYTES)
                ]
            )
            label_indices = np.arange(len(batch)), batch["label"].to_numpy()
            losses = [
                -_log_softmax(logits / temperature)[label_indices].sum()
                for temperature in _TEMPERATURES
            ]
            yield pa.record_batch({"choice": np.arange(len(losses)), "loss": losses})

    total_losses = np.log(_TEMPERATURES) ** 2 / 2
    for i, loss in (
        holdout.mapInArrow(compute_losses, "choice bigint, loss double")
        .groupBy("choice")
        .sum("loss")
        .collect()
    ):
        total_losses[i] += loss
    return float(_TEMPERATURES[total_losses.argmin()])
