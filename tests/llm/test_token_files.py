import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.measuring import measured
from tillroll.llm import inputs, queries
from tillroll.llm.pieces import vocabulary_path
from tillroll.llm.token_files import Layout, TokenFiles, make_text_encoder

FINE_GRAINED_LAYOUT = Layout(row_group_bytes=8192, page_bytes=1024, page_rows=16)


def reference_token_ids(
    texts: list[str | None], tokenizer_file: str = queries.TOKENIZER_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary_path(tokenizer_file))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def write_token_files(
    spark, output_dir: Path, rows, layout: Layout = Layout()
) -> TokenFiles:
    docs = with_conflicting_columns(
        documents(spark, rows), "part", "start", "token_ids"
    )
    return TokenFiles(spark, str(output_dir)).write(
        docs, vocabulary_path(queries.TOKENIZER_FILE), 0, layout
    )


@pytest.fixture(scope="module")
def texts() -> list[str]:
    return [generate_text(seed, 20 + seed % 50) for seed in range(4000)]


@pytest.fixture(scope="module")
def files(spark, tmp_path_factory, texts) -> TokenFiles:
    return write_token_files(
        spark,
        tmp_path_factory.mktemp("tokens"),
        list(enumerate(texts))[::-1],
        FINE_GRAINED_LAYOUT,
    )


def test_sample_data_matches_reference_tokenizer(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    doc_ids, sample_texts = zip(
        *inputs.documents(spark, data_dir)
        .select("doc_id", "text")
        .orderBy("doc_id")
        .collect()
    )
    token_ids = reference_token_ids(sample_texts)
    checksums = [
        zlib.crc32(np.array(doc_tokens, "<u4").tobytes()) for doc_tokens in token_ids
    ]
    expected = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        checksums,
    )
    assert sorted(queries.token_files(spark, data_dir).collect()) == list(expected)


def test_writes_all_edge_case_rows_in_order(spark, tmp_path):
    rows = [
        (None, "first"),
        (-5, generate_text(1, 400_000)),
        *[(-1, "twice")] * 2,
        *enumerate(EDGE_CASE_TEXTS),
        (2**62, "last"),
    ]
    actual = (
        write_token_files(spark, tmp_path, rows[::-1])
        .read()
        .toArrow()
        .sort_by("start")
        .to_pydict()
    )
    token_ids = reference_token_ids([text for _, text in rows])
    assert (actual["doc_id"], actual["token_ids"]) == (
        [doc_id for doc_id, _ in rows],
        token_ids,
    )
    assert actual["start"] == list(accumulate(map(len, token_ids[:-1]), initial=0))


def test_handles_empty_input(spark, tmp_path):
    empty_files = write_token_files(spark, tmp_path, [])
    assert empty_files.read().collect() == [] == empty_files.read_span(0, 10).collect()


def test_encodings_row_groups_and_page_indexes(spark, tmp_path, files):
    def read_footer(dataset: TokenFiles) -> pq.FileMetaData:
        return pq.read_metadata(
            max(
                Path(dataset.tokens_path).glob("*.parquet"),
                key=lambda path: path.stat().st_size,
            )
        )

    assert read_footer(files).num_row_groups > 1
    doc_id_chunk, token_ids_chunk = (
        read_footer(files).row_group(0).column(i) for i in (0, 4)
    )
    assert (
        "DELTA_BINARY_PACKED" in doc_id_chunk.encodings
        and "RLE_DICTIONARY" in token_ids_chunk.encodings
    )
    assert doc_id_chunk.has_column_index and token_ids_chunk.has_offset_index
    no_dictionary_files = write_token_files(
        spark, tmp_path, [(1, "one")], Layout(dictionary=False)
    )
    assert (
        "DELTA_BINARY_PACKED"
        in read_footer(no_dictionary_files).row_group(0).column(4).encodings
    )


def test_document_and_span_reads_avoid_full_scan(spark, files, texts):
    token_ids = reference_token_ids(texts)
    all_tokens = np.concatenate(token_ids).tolist()
    with measured(spark) as metrics:
        assert (
            files.read().where("doc_id = 2345").collect()[0].token_ids
            == token_ids[2345]
        )
        span = sorted(files.read_span(200_000, 200_500).collect())
    assert metrics.rows_read < 200
    assert (
        span[0].start == 200_000
        and sum((row.token_ids for row in span), []) == all_tokens[200_000:200_500]
    )
    multi_file_span = sorted(files.read_span(1000, len(all_tokens) + 5).collect())
    assert (
        np.concatenate([row.token_ids for row in multi_file_span]).tolist()
        == all_tokens[1000:]
    )


def test_other_tokenizer_types_fall_back_to_whole_text_encoding():
    edge_texts = [text or "" for text in EDGE_CASE_TEXTS]
    encode = make_text_encoder(
        Path(vocabulary_path("word_bpe_49k.json")).read_text(encoding="utf-8")
    )
    assert encode(pa.array(edge_texts)).to_pylist() == [
        ids[:-1] for ids in reference_token_ids(edge_texts, "word_bpe_49k.json")
    ]
