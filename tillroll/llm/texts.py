"""Whole texts as Arrow and NumPy arrays, for the operators that work on them inside tasks.

Texts reach a task as UTF-8 bytes, with null as empty. They are worked on in runs of bounded size and never cut short,
so a task's memory follows its longest text and not its partition.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 2**20

TextFunction = Callable[[pa.StringArray], dict[str, pa.Array | np.ndarray]]


def sanitize_text(column: str = "text") -> Column:
    """The text, with null as empty and U+FFFD for bytes that are not UTF-8."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def with_text_columns(
    docs: DataFrame,
    schema: dict[str, str],
    start: Callable[[], TextFunction],
    run_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns of `schema`, computed from `text` with no shuffle. They replace columns of the same name.

    `start` is called once in each task, and gives the function that turns a run of texts into these columns.
    """

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = start()
        for batch in batches:
            for texts in iter_chunks(batch, run_bytes):
                yield pa.record_batch(function(texts)).select(
                    list(schema)
                ).to_struct_array()
            pa.default_memory_pool().release_unused()

    fields = ", ".join(f"{name} {kind}" for name, kind in schema.items())
    # Marked so that the optimizer does not run it a second time for a filter on its result.
    computed = F.arrow_udf(compute, fields).asNondeterministic()(sanitize_text())
    holder = unique_column_name(docs)
    return (
        docs.withColumn(holder, computed)
        .withColumns({name: F.col(holder)[name] for name in schema})
        .drop(holder)
    )


def unique_column_name(rows: DataFrame, name: str = "_held") -> str:
    """A name for a working column that `rows` does not have."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name


def iter_chunks(values: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Consecutive slices of texts or lists, each with about `limit` bytes or elements, or with one longer value."""
    ends = get_offsets(values) + np.arange(len(values) + 1)
    first = 0
    while first < len(values):
        last = max(first + 1, np.searchsorted(ends, ends[first] + limit, "right") - 1)
        yield values[first:last]
        first = last


def get_offsets(values: pa.Array) -> np.ndarray:
    """Where each text or list begins if all are laid end to end, and where the last one ends."""
    length = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return lengths_to_offsets(length(values).fill_null(0).to_numpy())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the text or list that holds it."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts without nulls, end to end and not copied, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The bytes of `data`, cut at element offsets."""
    ends = (offsets * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(ends) - 1,
        [None, pa.py_buffer(ends), pa.py_buffer(data.ravel())],
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Split at ASCII white space: the distinct words, each word's index among them, and each text's word offsets."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    filled = pc.binary_length(words).to_numpy() > 0
    coded = words.dictionary_encode()
    return (
        coded.dictionary,
        coded.indices.to_numpy()[filled],
        lengths_to_offsets(filled)[get_offsets(lists)],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer: a one-to-one map of 64-bit numbers in which every bit moves every other."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
