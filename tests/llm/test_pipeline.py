import hashlib
from collections import Counter

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tillroll.llm import inputs
from tillroll.workspace import materialize


def test_each_stage_transforms_input_and_handles_edge_cases(spark, sample_dir):
    sample = inputs.documents(spark, sample_dir)
    labels = inputs.labels(spark, sample_dir).collect()
    clean_ids = {row.doc_id for row in labels if (row.quality, row.toxic) == (1, 0)}
    text = (
        sample.where(sample.doc_id.isin(clean_ids))
        .orderBy(-sample.n_chars)
        .first()
        .text
    )
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, 10**6),
        (None, text),
        *[(-1, text, None, None)] * 2,
        (2 * 10**6, f"{text}\n" * 60),
    ]
    docs = sample.unionByName(documents(spark, edge_cases), allowMissingColumns=True)
    docs = materialize(
        with_conflicting_columns(docs, "kept", "score", "row", "size", "token_ids")
    )

    id_counts = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, sample_dir)
        assert result.dtypes == docs.dtypes or name == "bpe_encoding"
        id_counts[name] = Counter(result.toArrow()["doc_id"].to_pylist())
    low_quality_ids = {row.doc_id for row in labels if row.quality == 0}
    assert (
        not low_quality_ids & set(id_counts["quality_classifier"])
        and len(clean_ids - set(id_counts["quality_classifier"])) <= 3
    )
    assert (
        not {10**6, 10**6 + 1} & set(id_counts["language_id"])
        and len(clean_ids - set(id_counts["language_id"])) <= 3
    )
    assert id_counts["simhash_near_dedup"][-1] == 1
    assert len(id_counts["simhash_near_dedup"]) < docs.select("text").distinct().count()
    assert {1, 2} <= set(id_counts["source_mixing"].values()) and clean_ids - set(
        id_counts["source_mixing"]
    )
    assert id_counts["bpe_encoding"].total() == docs.count()


def test_run_tokenizes_filtered_and_deduplicated_documents(spark, data_root):
    sf_dir = f"{data_root}/sf0.001"
    texts = dict(inputs.documents(spark, sf_dir).select("doc_id", "text").collect())
    low_quality_ids = {
        row.doc_id
        for row in inputs.labels(spark, sf_dir).where("quality = 0").collect()
    }
    rows = corpus_pipeline.run(spark, sf_dir).collect()
    id_counts = Counter(row.doc_id for row in rows)
    assert len(id_counts) == len({texts[doc_id] for doc_id in id_counts}) > 50
    assert not low_quality_ids & set(id_counts) and 1 < max(id_counts.values()) <= 3
    assert all(
        row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
        for row in rows
    )


def test_all_stages_handle_empty_input(spark, sample_dir):
    docs = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, sample_dir))
    assert docs.collect() == []
