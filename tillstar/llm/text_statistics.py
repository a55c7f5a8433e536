"""Document-level statistics that distinguish prose from low-quality text without word lists."""

import string

import numpy as np
import pyarrow as pa

from tillstar.llm.ragged import Ragged
from tillstar.llm.words import WordBatch

_PROSE_PUNCTUATION = ".,;:?'\"()-"
# The UTF-8 bytes of each character class. Non-ASCII characters are identified by their lead byte.
_CHARACTER_CLASSES = {
    "small_letters": string.ascii_lowercase.encode(),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "prose_marks": _PROSE_PUNCTUATION.encode(),
    "symbols": bytes(
        set(string.punctuation.encode()) - set(_PROSE_PUNCTUATION.encode())
    ),
    "white_space": string.whitespace.encode(),
    "controls": bytes({*range(32), 127} - set(string.whitespace.encode())),
    "beyond_ascii": bytes(range(0xC0, 0x100)),
}
_SHORT_WORD_BYTES = 3

STATISTICS = (
    *_CHARACTER_CLASSES,
    "log_words",
    "log_word_length",
    "log_line_length",
    "short_words",
    "repeated_words",
    "repeated_word_pairs",
    "repeated_phrases",
    "repeated_lines",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text.

    Each value is a ratio in [0, 1] or is log-scaled. An empty text gives all zeros.
    """
    words = WordBatch(texts)
    class_counts = _count_character_classes(words.utf8)
    bounds = words.line_bounds()
    lines = Ragged(
        words.digests(bounds[:-1], bounds[1:]), np.searchsorted(bounds, words.offsets)
    )
    word_lengths = Ragged(words.ends - words.starts, words.offsets)
    return np.column_stack(
        [
            _safe_divide(class_counts, class_counts.sum(axis=1, keepdims=True)),
            np.log1p(words.counts),
            np.log1p(_safe_divide(word_lengths.sums(), words.counts)),
            np.log1p(_safe_divide(words.counts, lines.lengths)),
            _safe_divide(
                word_lengths.where(word_lengths.values <= _SHORT_WORD_BYTES).lengths,
                words.counts,
            ),
            *(_duplicate_ratio(words.shingles(width)) for width in (1, 2, 5)),
            _duplicate_ratio(lines),
        ]
    )


def _count_character_classes(utf8: Ragged) -> np.ndarray:
    class_masks = np.array(
        [
            np.isin(range(256), list(class_bytes))
            for class_bytes in _CHARACTER_CLASSES.values()
        ]
    )
    return np.array(
        [class_masks @ np.bincount(text, minlength=256) for text in utf8.rows()]
    )


def _duplicate_ratio(hashes: Ragged) -> np.ndarray:
    return _safe_divide(hashes.lengths - hashes.distinct().lengths, hashes.lengths)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
