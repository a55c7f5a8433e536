"""Tokenize text with a per-word cache, producing the same ids as the ``tokenizers`` library."""

import os
import re
import struct
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillstar.llm.ragged import Ragged

ID_TYPE = np.dtype("<u4")
LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))

_REMEMBERED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 48
_PLAIN_WORD_PATTERN = re.compile(f" ?[{LATIN_LETTERS}]+")
# Synthetic text covering every kind of word boundary, plus upper- and lowercase plain words.
_PROBE_TEXT = (
    f"It's a tesT,  of\n\n  Words.\n12345 .. e.g. a-b é! \tx\xa0 y \n{LATIN_LETTERS} z "
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str | os.PathLike) -> str:
    """Load a tokenizer, disable truncation and padding, and return JSON to send to executors."""
    tokenizer = Tokenizer.from_file(os.fspath(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer.to_str()


@lru_cache(maxsize=1)
def encoder_for(tokenizer_json: str) -> "Encoder":
    """Return the per-process encoder, so that later tasks reuse its word cache."""
    return Encoder(Tokenizer.from_str(tokenizer_json))


class Encoder(dict[bytes, bytes]):
    """Encodes texts word by word, using a bounded cache of packed token ids.

    This is exact only if the tokenizer never looks across word boundaries, which is checked on a
    probe text at construction. Otherwise the encoder falls back to encoding whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self._spelling = {ord(letter): self._spell(letter) for letter in LATIN_LETTERS}
        self._spelling[ord(" ")] = self._spell(" a").removesuffix(self._spell("a"))

        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        probe = _PROBE_TEXT + "".join(
            f"a {content} b{content}." for content in added_tokens
        )
        per_word_ids = self._encode_by_word(pa.array([probe])).values.tobytes()
        self.is_word_local = per_word_ids == self._encode_whole(probe)

    def encode(self, texts: pa.Array, end_id: int | None = None) -> Ragged:
        """Return each text's token ids, appending ``end_id`` if given. Nulls count as empty."""
        if self.is_word_local:
            ids = self._encode_by_word(texts)
        else:
            packed = [self._encode_whole(text or "") for text in texts.to_pylist()]
            ids = Ragged.from_bytes(pa.array(packed, pa.binary()), ID_TYPE)
        if end_id is None:
            return ids
        terminated_ids = np.insert(ids.values, ids.offsets[1:], end_id)
        return Ragged(terminated_ids, ids.offsets + np.arange(len(ids.offsets)))

    def encode_words(self, words: pa.Array) -> Ragged:
        """Return the token ids of one-off words, bypassing the cache."""
        word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return Ragged.from_bytes(
            pa.array(map(self._encode_word, word_bytes), pa.binary()), ID_TYPE
        )

    def _encode_by_word(self, texts: pa.Array) -> Ragged:
        # Evict the newest entries first, since the earliest words tend to be the most frequent.
        if len(self) > _REMEMBERED_WORDS:
            for _ in range(len(self) - _REMEMBERED_WORDS * 3 // 4):
                self.popitem()
        utf8 = Ragged.from_bytes(texts)
        boundaries = _find_word_boundaries(utf8)
        words = Ragged(utf8.values, boundaries).to_bytes().dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        packed = pa.array(
            list(map(self.__getitem__, distinct_words)), pa.large_binary()
        )
        ids = Ragged.from_bytes(packed.take(words.indices), ID_TYPE)
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(boundaries, utf8.offsets)]
        )

    def __missing__(self, word: bytes) -> bytes:
        packed = self._encode_word(word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = packed
        return packed

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if not _PLAIN_WORD_PATTERN.fullmatch(text):
            return self._encode_whole(text)
        # Calling the model directly is four times as fast as the library's full pipeline.
        tokens = self.tokenizer.model.tokenize(text.translate(self._spelling))
        return _pack_ids([token.id for token in tokens])

    def _encode_whole(self, text: str) -> bytes:
        return _pack_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _spell(self, text: str) -> str:
        """Normalize and pre-tokenize ``text`` into the form the tokenizer's model receives."""
        if self.tokenizer.normalizer is not None:
            text = self.tokenizer.normalizer.normalize_str(text)
        if self.tokenizer.pre_tokenizer is None:
            return text
        return "".join(
            part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
        )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _find_word_boundaries(utf8: Ragged) -> np.ndarray:
    """Split before a word-ending space, around a lone newline, and between letter and punctuation."""
    padded = np.concatenate([np.zeros(3, np.uint8), utf8.values, np.zeros(1, np.uint8)])
    curr = padded[3:]
    prev1 = padded[2:-1]
    prev2 = padded[1:-2]
    prev3 = padded[:-3]
    # In UTF-8, all non-ASCII whitespace has lead byte C2, E1, E2 or E3. Characters with lead byte
    # C3 are letters, except for the multiplication and division signs.
    after_word = (prev1 > ord(" ")) & (prev2 != 0xC2) & ~_in_range(prev3, b"\xe1\xe3")
    after_accented = (prev2 == 0xC3) & ((prev1 | 32) != 0xB7)
    after_letter = _in_range(prev1 | 32, b"az") | after_accented

    ends_line = after_word & (curr == ord("\n"))
    is_boundary = (
        ends_line
        | (after_word & (curr == ord(" ")))
        | (after_letter & _in_range(curr, b"!/"))
    )
    is_boundary[1:] |= ends_line[:-1] & _in_range(curr[1:], b"!~")
    is_boundary[utf8.offsets] = True
    return np.flatnonzero(is_boundary)


def _in_range(values: np.ndarray, bounds: bytes) -> np.ndarray:
    return (values >= bounds[0]) & (values <= bounds[1])
