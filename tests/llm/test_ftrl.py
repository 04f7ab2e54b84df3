import numpy as np
import pyarrow as pa

from tests.llm.corpus import frame
from tillroll.llm.ftrl import FtrlTrainer, SparseRows, sample_examples


def test_elastic_net_recovers_sparse_weights(spark):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(2000, 20))
    targets = 2 * features[:, 3] - features[:, 7] + 5 + rng.normal(size=2000) * 0.1
    indices = np.arange(2000)
    examples = pa.table(
        {
            "text": indices.astype(str),
            "label": targets,
            "shard": indices % 3,
            "place": indices,
        }
    )

    def featurize(texts):
        batch_features = features[texts.cast("int64").to_numpy()]
        return SparseRows(
            20 * np.arange(len(texts) + 1),
            np.tile(np.arange(20), len(texts)),
            batch_features.ravel(),
        )

    def squared_error_gradients(scores, labels, intercepts):
        errors = scores + intercepts - labels[:, None]
        return errors, errors.sum(keepdims=True)

    trainer = FtrlTrainer(rate=1, l1=200, l2=1)
    weights, intercept = trainer.fit(
        spark.createDataFrame(examples), featurize, (20, 1), 1, squared_error_gradients
    )
    assert np.flatnonzero(weights).tolist() == [3, 7]
    assert np.allclose(
        [weights[3, 0], weights[7, 0], intercept.item()], [2, -1, 5], atol=0.05
    )


def test_sampling_caps_size_deduplicates_and_keeps_minority_class_when_balanced(spark):
    rows = [
        *((f"text {i}", 0) for i in range(3000)),
        *((f"rare {i % 10}", 1) for i in range(30)),
    ]
    labelled = frame(spark, rows, {"text": pa.string(), "label": pa.int32()})
    balanced_counts, unbalanced_counts = (
        dict(
            sample_examples(labelled, [3000, 30], 200, balanced)
            .groupBy("label")
            .count()
            .collect()
        )
        for balanced in (True, False)
    )
    assert balanced_counts[1] == 10 and 120 < balanced_counts[0] <= 190
    assert (
        unbalanced_counts.get(1, 0) < 5 and 150 < sum(unbalanced_counts.values()) <= 200
    )
