"""Vectorised tokenization of text batches with NumPy, which avoids creating a Python object per word."""

import string
from collections.abc import Sequence

import numpy as np

WHITE_SPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


class TokenizedTexts:
    """A batch of UTF-8 ``texts`` split into words on the bytes in ``separators``, with ASCII letters lowercased.

    Attributes:
        data: The concatenated texts, each preceded by a newline.
        text_starts: The start offset of each text in ``data``.
        starts, ends: The start and end offsets of each word in ``data``.
        bounds: Word index boundaries; text ``i`` has the words in the slice ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(self, texts: Sequence[bytes], separators: bytes):
        self.data = b"\n".join([b"", *texts, b" " * 8]).lower()
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        in_word = np.frombuffer(
            self.data.translate(bytes(code not in separators for code in range(256))),
            bool,
        )
        word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = word_boundaries[0::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return owners(self.counts())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        lengths = self.ends - self.starts
        hashes = splitmix64_mix(self.read(self.starts, lengths))
        long_word_idx = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, extra_chunk_counts)
        offsets = (concat_ranges(extra_chunk_counts) + 1) * 8
        chunks = self.read(self.starts[word_idx] + offsets, lengths[word_idx] - offsets)
        np.add.at(
            hashes,
            word_idx,
            splitmix64_mix(chunks ^ splitmix64_mix(offsets.astype(np.uint64))),
        )
        return hashes

    def read(self, offsets: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read ``lengths`` bytes (at most eight) at each offset of ``data`` as a little-endian uint64."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        masks = np.array([(1 << 8 * length) - 1 for length in range(9)], np.uint64)
        return uint64_view[offsets] & masks[np.minimum(lengths, 8)]


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def owners(counts: np.ndarray) -> np.ndarray:
    """Repeat each index by its count: ``[2, 0, 3]`` gives ``[0, 0, 2, 2, 2]``."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(count)`` for each count: ``[2, 0, 3]`` gives ``[0, 1, 0, 1, 2]``."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def group_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, then the row count: ``[7, 7, 4]`` gives ``[0, 2, 3]``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def count_pairs(
    row_idx: np.ndarray, col_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (row, column) pairs and their counts. Column indices must be below 2**32."""
    pairs, counts = np.unique(row_idx << 32 | col_idx, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts
