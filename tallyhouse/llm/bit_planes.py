"""Exact integer dot products using bit slicing.

Bit plane ``j`` of an integer vector holds bit ``j`` of every component, packed into 64-bit words. The dot product of
two vectors is the sum, over all pairs of their planes, of the popcount of the bitwise AND times both place values.
"""

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import get_segment_ids, get_run_offsets

# Maximum number of 64-bit words per batch, so that the bit planes fit in the CPU cache.
_MAX_BUFFERED_WORDS = 2**15


@dataclass(frozen=True)
class SignedPlanes:
    """A vector as two's complement bit planes, one row of words each. The last plane's place value is negative."""

    planes: np.ndarray
    place_values: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "SignedPlanes":
        bits = np.arange(int(np.abs(values).max()).bit_length() + 1)
        padded = np.pad(values.astype(np.int64), (0, -len(values) % 64))
        planes = np.packbits(
            (padded >> bits[:, None] & 1).astype(bool), axis=1, bitorder="little"
        ).view("<u8")
        return cls(planes, np.where(bits == bits[-1], -1, 1) * 2**bits)

    def dot(
        self, rows: np.ndarray, columns: np.ndarray, counts: np.ndarray, n_rows: int
    ) -> np.ndarray:
        """Return the dot product with each row of a sparse count matrix in COO format.

        Entries must be unique and in row-major order.
        """
        products = np.zeros(n_rows, np.int64)
        width = self.planes.shape[1]
        batch_size = max(_MAX_BUFFERED_WORDS // width, 1)
        for bit in range(int(counts.max(initial=0)).bit_length()):
            entries = np.flatnonzero(counts >> bit & 1)
            # Skip rows whose plane is all zeros, so that one long text doesn't add planes for the other rows.
            row_offsets = get_run_offsets(rows[entries])
            for start in range(0, len(row_offsets) - 1, batch_size):
                offsets = row_offsets[start : start + batch_size + 1]
                planes = _pack_bit_plane(
                    get_segment_ids(offsets),
                    columns[entries[offsets[0] : offsets[-1]]],
                    width,
                )
                products[rows[entries[offsets[:-1]]]] += (
                    self._weighted_overlap(planes) << bit
                )
        return products

    def _weighted_overlap(self, planes: np.ndarray) -> np.ndarray:
        return self.place_values @ [
            np.bitwise_count(planes & mask).sum(axis=1, dtype=np.int32)
            for mask in self.planes
        ]


def _pack_bit_plane(rows: np.ndarray, columns: np.ndarray, width: int) -> np.ndarray:
    """Build a bit plane of ``width`` words per row, setting the bit at each (row, column) position."""
    planes = np.zeros((rows[-1] + 1, width), np.uint64)
    word_indices = rows * width + (columns >> 6)
    starts = get_run_offsets(word_indices)[:-1]
    planes.flat[word_indices[starts]] = np.bitwise_or.reduceat(
        np.uint64(1) << (columns & 63).astype(np.uint64), starts
    )
    return planes
