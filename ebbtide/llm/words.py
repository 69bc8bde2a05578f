"""Word offsets and hashes for a batch of texts, stored as flat NumPy arrays."""

import numpy as np

from ebbtide.llm import arrays
from ebbtide.llm.arrays import GOLDEN_GAMMA, ArrowColumn


class WordIndex:
    """Index of word positions and hashes for a batch of texts. Null texts have no words.

    ``data`` holds the UTF-8 bytes. ``text_bounds`` and ``bounds`` are each text's byte and word
    offsets. Per word, ``starts`` and ``ends`` are byte offsets and ``owners`` is its text's index.
    """

    def __init__(self, texts: ArrowColumn) -> None:
        self.data, self.text_bounds = arrays.to_byte_buffer(texts)
        in_word = (self.data != 0x20) & (self.data - 0x09 > 0x0D - 0x09)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1]).astype(np.int32)
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]).astype(np.int32) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)
        self.owners = arrays.get_parent_indices(self.bounds)
        self.hashes = arrays.hash_ranges(self.data, self.starts, self.ends)

    def __len__(self) -> int:
        return len(self.starts)

    def window_ends(self, size: int) -> np.ndarray:
        """Return the last word index of every ``size``-word window that fits within one text."""
        lag = max(size - 1, 0)
        end_text_indices = self.owners[lag:]
        return (
            np.flatnonzero(
                end_text_indices == self.owners[: len(end_text_indices)]
            ).astype(np.int32)
            + lag
        )

    def grams(self, size: int, ends: np.ndarray, seed: int = 0) -> np.ndarray:
        """Hash the ``size``-word n-grams ending at ``ends``, truncated at the start of a text."""
        padded_indices = np.arange(len(self)) + (self.owners + np.int64(1)) * size
        padded_hashes = np.zeros(len(self) + (len(self.counts) + 1) * size, np.uint64)
        padded_hashes[padded_indices] = self.hashes
        rolling_hashes = np.zeros(len(padded_hashes) - size, np.uint64)
        for offset in range(1, size + 1):
            rolling_hashes *= GOLDEN_GAMMA * (2 * seed + 1) % 2**64
            rolling_hashes += padded_hashes[offset : offset + len(rolling_hashes)]
        return arrays.mix64(rolling_hashes[padded_indices[ends] - size])

    def once_per_text(
        self, size: int, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate windows within each text and return their ends and hashes in text order."""
        hashes = self.grams(size, ends)
        _, unique_indices = arrays.group(arrays.salt_hashes(hashes, self.owners[ends]))
        unique_indices.sort()
        return ends[unique_indices], hashes[unique_indices]

    def times_in_text(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count how often each window, given by its hash and end, occurs in its own text."""
        group_ids, _ = arrays.group(arrays.salt_hashes(hashes, self.owners[ends]))
        return np.bincount(group_ids)[group_ids]

    def covered(self, size: int, ends: np.ndarray) -> np.ndarray:
        """Flag words covered by ``size``-word windows ending at ``ends``, which must be unique."""
        deltas = np.zeros(len(self) + 1, np.int32)
        deltas[ends - (size - 1)] += 1
        deltas[ends + 1] -= 1
        return np.cumsum(deltas[:-1], dtype=np.int32) > 0
