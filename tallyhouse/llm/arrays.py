"""Ragged array helpers. Sequences share one flat array, with sequence ``i`` at ``offsets[i]:offsets[i + 1]``."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\x0b\x0c\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def get_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def get_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    run_offsets = get_run_offsets(sorted_values)
    return sorted_values[run_offsets[:-1]], np.diff(run_offsets)


def chunk_row_indices(
    n_rows: int, n_columns: int, pairs_per_chunk: int = 2**21
) -> list[np.ndarray]:
    """Split the row indices into chunks, targeting ``pairs_per_chunk`` row-column pairs in each."""
    return np.array_split(
        np.arange(n_rows), min(n_rows, -(-n_rows * n_columns // pairs_per_chunk))
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    offsets_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def flatten_to_bytes(strings: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and offsets of a string array. The array must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def gather_lists(
    lists: pa.ListArray, indices: pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Gather the lists at ``indices`` and concatenate them into one list per sequence defined by ``offsets``."""
    gathered = lists.take(indices)
    return list_array(gathered.values, gathered.offsets.to_numpy()[offsets])


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. ``bounds`` holds each text's offsets into ``values``."""

    values: pa.BinaryArray
    bounds: np.ndarray


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = True
) -> Words:
    """Split texts on ``separators``, which must be ASCII and include the space. ``lower`` only affects A to Z."""
    data, text_offsets = flatten_to_bytes(texts)
    table = bytes.maketrans(separators, b" " * len(separators))
    codes = np.frombuffer(data.translate(table.lower() if lower else table), np.uint8)
    in_word = codes != ord(" ")
    continues_word = np.zeros(len(codes) + 1, bool)
    np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    return Words(
        binary_array(codes[in_word], lengths_to_offsets(ends - starts + 1)),
        np.searchsorted(starts, text_offsets),
    )
