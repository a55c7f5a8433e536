"""Find and hash the words, lines and shingles in a batch of texts.

Words are delimited by ASCII whitespace, with A to Z lowercased. Words and word sequences are
identified by 63-bit hashes that are independent of their position in the text.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa

from tillstar.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

HASH_RANGE = 2**63

# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class WordBatch:
    """The words of a batch of texts, indexed consecutively. Text ``i`` starts at ``offsets[i]``."""

    def __init__(self, texts: pa.Array):
        self.utf8 = Ragged.from_bytes(texts)
        data, text_offsets = self.utf8
        in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.offsets)

    def digests(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash the word sequence in each index range ``[start, end)``."""
        prefix_sums, inverse_powers = self._polynomial
        return (
            _mix((prefix_sums[end] - prefix_sums[start]) * inverse_powers[start]) >> 1
        ).view(np.int64)

    def shingles(self, width: int) -> Ragged:
        """Hash each text's ``width``-word shingles. A shorter, non-blank text is one shingle."""
        counts = np.maximum(self.counts - width + 1, np.sign(self.counts))
        start = concat_ranges(self.offsets[:-1], counts)
        end = start + np.repeat(np.minimum(self.counts, width), counts)
        return Ragged(self.digests(start, end), lengths_to_offsets(counts))

    def line_bounds(self, min_newlines: int = 1) -> np.ndarray:
        """Return the index of each line's first word, followed by the total word count.

        A line begins at the start of a text or after at least ``min_newlines`` newlines.
        """
        newlines = np.flatnonzero(self.utf8.values == ord("\n"))
        next_words, counts = np.unique(
            np.searchsorted(self.starts, newlines), return_counts=True
        )
        return np.union1d(next_words[counts >= min_newlines], self.offsets)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.searchsorted(self.offsets, word_indices, side="right") - 1

    @cached_property
    def places(self) -> np.ndarray:
        """The code point offset of each word in the batch, followed by the total length."""
        return self._code_points_before(np.append(self.starts, len(self.utf8.values)))

    @cached_property
    def text_places(self) -> np.ndarray:
        """The code point offset of each text in the batch, followed by the total length."""
        return self._code_points_before(self.utf8.offsets)

    def _code_points_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        continuations = np.flatnonzero(self.utf8.values >> 6 == 0b10)
        return byte_offsets - np.searchsorted(continuations, byte_offsets)

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        """Prefix sums of the words' polynomial rolling hash, and the inverse powers of its base."""
        count = len(self.starts)
        powers = np.cumprod(np.full(count, _GOLDEN_GAMMA, np.uint64))
        prefix_sums = np.zeros(count + 1, np.uint64)
        np.cumsum(self._word_hashes() * powers, out=prefix_sums[1:])
        return prefix_sums, np.cumprod(
            np.full(count, pow(_GOLDEN_GAMMA, -1, 2**64), np.uint64)
        )

    def _word_hashes(self) -> np.ndarray:
        """Hash each word by summing the hashes of its 8-byte chunks, salted with their offsets."""
        data = self.utf8.values
        lowercased = np.zeros(len(data) + 8, np.uint8)
        lowercased[:-8] = data + ((data >= ord("A")) & (data <= ord("Z"))) * np.uint8(
            32
        )
        windows = np.ndarray(len(data), "<u8", lowercased, strides=1)

        sizes = self.ends - self.starts
        hashes = _mix(windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        long_words = np.flatnonzero(sizes > 8)
        extra_chunks = (sizes[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunks)
        offsets = 8 * concat_ranges(1, extra_chunks)
        chunks = windows[self.starts[word_indices] + offsets]
        chunks &= _LOW_BYTE_MASKS[np.minimum(sizes[word_indices] - offsets, 8)]
        np.add.at(
            hashes, word_indices, _mix(chunks + offsets.view(np.uint64) * _GOLDEN_GAMMA)
        )
        return _mix(hashes + sizes.view(np.uint64))


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)
