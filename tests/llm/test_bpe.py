import base64
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    frame,
    generate_text,
    with_conflicting_columns,
)
from tillroll.llm import bpe, inputs, queries
from tillroll.llm.pieces import (
    SPLIT_PATTERN,
    PieceEncoder,
    split_into_pieces,
    vocabulary_path,
)

EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.text("  \n\t\x1c\u0085  　'stdlre1²é漢«—_.<|", max_size=20), max_size=5
)


def load_reference_encoding(name: str = queries.RANKS_FILE) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(vocabulary_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@given(EDGE_CASE_TEXT_STRATEGY)
@settings(max_examples=500, deadline=None, database=None)
def test_split_into_pieces_preserves_regex_matches(texts):
    pieces, offsets = split_into_pieces(pa.array(texts, pa.string()))
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        matches = [
            regex.findall(SPLIT_PATTERN, piece.decode())
            for piece in pieces[start:stop].to_pylist()
        ]
        assert sum(matches, []) == regex.findall(SPLIT_PATTERN, text)


@pytest.mark.parametrize("name", [queries.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_merge_ties_and_long_words_match_tiktoken_with_cache_eviction(name):
    runs = [
        unit * count
        for unit in ("a", "ab", "=", " ", "\n", "0", "漢")
        for count in (3, 7, 127, 129, 20_001)
    ]
    texts = [*runs, generate_text(1, 5000).replace(" ", ""), str(7**2000)]
    encoder = PieceEncoder(
        bpe.Codec(*bpe.read_vocabulary(vocabulary_path(name))).encode,
        remembered_bytes=1000,
    )
    expected = load_reference_encoding(name).encode_ordinary_batch(texts)
    assert encoder(pa.array(texts)).to_pylist() == expected
    assert encoder(pa.array(texts[:12])).to_pylist() == expected[:12]


def test_edge_cases_and_sample_data_match_tiktoken_and_round_trip(spark, data_root):
    sample = [
        row.text for row in inputs.documents(spark, f"{data_root}/sf0.001").collect()
    ]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *sample, generate_text(2, 400_000)]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "token_ids", "decoded"
    )
    ranks_path = vocabulary_path(queries.RANKS_FILE)
    reference_encoding = load_reference_encoding()
    rows = bpe.decode(bpe.encode(docs, ranks_path), ranks_path).toArrow().to_pylist()
    assert len(rows) == len(texts)
    for row in rows:
        assert row["token_ids"] == reference_encoding.encode_ordinary(row["text"] or "")
        assert (row["decoded"].decode(), row["_held"]) == (row["text"] or "", "clash")


def test_decode_handles_nulls_partial_characters_and_invalid_ids(spark):
    partial_utf8_token = load_reference_encoding().encode_single_token(b"\xe6")
    token_lists = [None, [], [partial_utf8_token], [0, None], [0, 60_000], [-1], [1, 0]]
    df = frame(spark, zip(token_lists), {"token_ids": pa.list_(pa.int32())}).coalesce(1)
    decoded = [
        row.decoded
        for row in bpe.decode(df, vocabulary_path(queries.RANKS_FILE)).collect()
    ]
    assert decoded == [b"", b"", b"\xe6", None, None, None, b'"!']


def test_encode_handles_empty_input_and_null_text(spark):
    assert queries.encode_with_checksums(documents(spark, [])).collect() == []
    assert (
        queries.encode_with_checksums(documents(spark, [(1, None)])).first().n_tokens
        == 0
    )
