"""Cached tokenization that encodes each distinct word once per task.

Byte-level BPE never merges across two matches of its split pattern. So a text can be split at any guaranteed match
boundary, and its token ids are the concatenated ids of its pieces. Most pieces in a corpus are duplicates.
"""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.texts import (
    to_binary_array,
    get_bytes_and_offsets,
    to_list_array,
    get_offsets,
)

# The pre-tokenization pattern that byte-level BPE tokenizers of the GPT-2 family use to split text into words.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_BYTES = 2**21
MAX_CACHE_BYTES = 24 * 2**20

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def split_into_pieces(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts into pieces of whole `SPLIT_PATTERN` matches, and return them with each text's piece offsets.

    A match ends before the last whitespace preceding other text, and between an ASCII letter and an ASCII non-letter.
    """
    data, offsets = get_bytes_and_offsets(texts)
    is_space = (data == 0x20) | (data - 0x09 < 5)
    is_letter = (data | 0x20) - ord("a") < 26
    is_non_space = ~is_space
    for lead_byte in _UNICODE_SPACE_LEAD_BYTES:
        is_non_space &= data != lead_byte
    is_non_space[offsets[offsets < len(data)]] = False
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_space[:-1] & is_non_space[1:]
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


class PieceEncoder:
    """Encodes texts as lists of token ids, calling `encode` only on cache misses.

    When the cache is full, the newer half is evicted, since the most frequent pieces are seen first.
    """

    def __init__(
        self,
        encode: Callable[[pa.BinaryArray], pa.ListArray],
        remembered_bytes: int = MAX_CACHE_BYTES,
    ):
        self._encode = encode
        self._limit = remembered_bytes
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        pieces, offsets = split_into_pieces(texts)
        dict_encoded = pieces.dictionary_encode()
        cache_indices = self._learn(dict_encoded.dictionary)
        token_ids = self._ids.take(cache_indices).take(dict_encoded.indices)
        return to_list_array(token_ids.flatten(), get_offsets(token_ids)[offsets])

    def _learn(self, unique_pieces: pa.BinaryArray) -> np.ndarray:
        """Encode and cache any uncached pieces, and return each piece's cache index."""
        while len(self._ids) and self._pieces.nbytes + self._ids.nbytes > self._limit:
            self._pieces, self._ids = (
                self._pieces[: len(self._ids) // 2],
                self._ids[: len(self._ids) // 2],
            )
        matches = pc.index_in(self._pieces, unique_pieces)
        cache_indices = np.full(len(unique_pieces), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
            new_pieces = unique_pieces.take(misses)
            self._pieces = pa.concat_arrays([self._pieces, new_pieces])
            self._ids = pa.concat_arrays([self._ids, self._encode(new_pieces)])
        return cache_indices
