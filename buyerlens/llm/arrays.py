"""Running NumPy code over batches of texts inside tasks, in portions of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8, struct

CHUNK_BYTES = 2**20
# Space, and tab to carriage return.
WHITESPACE = b" \t\n\v\f\r"


def sanitize_text(text: Column | str) -> Column:
    """A text as the kernels take it: valid UTF-8, and empty for null."""
    return coalesce(make_valid_utf8(text), lit(""))


def iter_chunks(texts: pa.Array, portion_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cut a batch into runs of whole texts that exceed ``portion_bytes`` by less than one text."""
    portion = (
        lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)[:-1] // portion_bytes
    )
    starts = np.flatnonzero(np.diff(portion, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def apply_text_kernel(
    kernel: Callable[..., pa.Array],
    result_type: str,
    text: Column | str,
    *others: Column,
    portion_bytes: int = CHUNK_BYTES,
) -> Column:
    """The column that ``kernel(texts, *others)`` computes, one portion of rows at a time."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Python workers are reused, and would otherwise hold on to the buffers of earlier tasks.
        pa.default_memory_pool().release_unused()
        for batch in batches:
            columns = batch.flatten()
            for rows in iter_chunks(columns[0], portion_bytes):
                yield kernel(*(column[rows] for column in columns))

    arguments = (
        column.alias(f"argument_{place}")
        for place, column in enumerate((sanitize_text(text), *others))
    )
    return arrow_udf(apply, result_type)(struct(*arguments))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of a row of runs starts, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the run that it lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The given integer ranges, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segmented_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run, which is 0 for an empty one and does not depend on the other runs."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled])
    return sums


def segmented_unique(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each run sorted and without repeats, and the new offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    new = np.ones(len(values) + 1, bool)
    new[1:-1] = values[1:] != values[:-1]
    new[offsets] = True
    kept = np.flatnonzero(new[:-1])
    return values[kept], np.searchsorted(kept, offsets)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, by the SplitMix64 step."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings, end to end, and their offsets."""
    strings = strings.cast(pa.large_binary())
    offsets = lengths_to_offsets(pc.binary_length(strings).to_numpy())
    if not offsets[-1]:
        return np.zeros(0, np.uint8), offsets
    _, stored_offsets, data = strings.buffers()
    start = np.frombuffer(stored_offsets, np.int64)[strings.offset]
    return np.frombuffer(data, np.uint8)[start : start + offsets[-1]], offsets


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of ``bytes_of``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def tokenize(
    texts: pa.Array, byte_classes: bytes
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The tokens of all texts, and each text's offset among them.

    A token is a longest run of bytes of one class. Bytes of class 0 only separate tokens.
    """
    data, offsets = strings_to_buffers(texts)
    classes = np.frombuffer(data.tobytes().translate(byte_classes), np.uint8)
    changes = np.ones(len(data) + 1, bool)
    changes[1:-1] = classes[1:] != classes[:-1]
    changes[offsets] = True
    bounds = np.flatnonzero(changes)
    runs = np.flatnonzero(classes[bounds[:-1]])
    tokens = binary_array(
        data[classes != 0], lengths_to_offsets(bounds[runs + 1] - bounds[runs])
    )
    return tokens.dictionary_encode(), np.searchsorted(bounds[runs], offsets)


def hash_tokens(tokens: pa.DictionaryArray) -> np.ndarray:
    """A 64-bit hash of each token."""
    distinct = tokens.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[tokens.indices.to_numpy()]
