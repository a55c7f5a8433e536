"""Static range asymmetric numeral system (Duda, 2013) with interleaved lanes (Giesen, 2014).

A block's token ids are distributed round-robin across coders (lanes) that advance in lockstep and
share one stream of 32-bit words. All numbers in a block are little-endian:

    header       "rANS", frequency table checksum, id count, lanes, ids per segment (4 bytes each)
    checkpoints  per segment: word offset (4), CRC-32 of its ids (4), each lane's state (8)
    words        renormalisation output of the lanes, in the order the decoder reads it

Each segment can be decoded and verified independently from its checkpoint.
"""

import struct
import zlib
from functools import cached_property
from typing import Self

import numpy as np

from tillstar.llm.ragged import lengths_to_offsets
from tillstar.llm.tokenizing import ID_TYPE

_MAGIC = b"rANS"
_HEADER = struct.Struct("<4sIIII")
_WORD_BITS = 32
# Between steps, each lane's state is in the range [2**31, 2**63).
_STATE_BITS = 63
_MIN_STATE = 1 << (_STATE_BITS - _WORD_BITS)
_STEPS_PER_SEGMENT = 512
_MAX_LANES = 1024


class CorruptBlockError(ValueError):
    """Raised when a block is corrupt or was encoded with a different frequency table."""


class FrequencyTable:
    """Quantised frequencies (slots per id) that sum to a power of two, shared by all blocks."""

    def __init__(self, slots: np.ndarray):
        self.slots = slots.astype("<u8")
        self.checksum = zlib.crc32(self.slots)
        self._first_slots = np.cumsum(self.slots) - self.slots
        self._bits = int(self.slots.sum()).bit_length() - 1

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Self:
        """Allocate one slot to each observed id and the rest in proportion to ``counts``."""
        observed = counts > 0
        if not observed.any():
            return cls(counts)
        total = 1 << max(int(observed.sum()).bit_length() + 5, 16)
        slots = observed + (counts / counts.sum() * (total - observed.sum())).astype(
            np.int64
        )
        slots[counts.argmax()] += total - slots.sum()
        return cls(slots)

    def encode(self, ids: np.ndarray) -> bytes:
        """Encode ids as one block. Raises ``ValueError`` if an id has no slots."""
        if len(ids) and (ids.max() >= len(self.slots) or not self.slots[ids].all()):
            raise ValueError("the frequency table lacks an id")
        num_lanes = min(len(ids) // _STEPS_PER_SEGMENT + 1, _MAX_LANES)
        segment_size = num_lanes * _STEPS_PER_SEGMENT
        checkpoints = np.zeros(
            -(-len(ids) // segment_size), _checkpoint_dtype(num_lanes)
        )
        states = np.full(num_lanes, _MIN_STATE, np.uint64)
        encoded = []
        for index in reversed(range(len(checkpoints))):
            segment = ids[index * segment_size :][:segment_size].astype(ID_TYPE)
            encoded.insert(0, self._encode_segment(segment, states))
            checkpoints[index] = 0, zlib.crc32(segment), states
        checkpoints["words_before"] = lengths_to_offsets(
            [len(words) for words in encoded]
        )[:-1]
        header = _HEADER.pack(_MAGIC, self.checksum, len(ids), num_lanes, segment_size)
        return b"".join([header, checkpoints.tobytes(), *encoded])

    def decode(
        self, block: bytes, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Return a block's ids at positions ``[start, end)``, decoding only their segments."""
        try:
            magic, checksum, num_ids, num_lanes, segment_size = _HEADER.unpack_from(
                block
            )
            num_segments = -(-num_ids // segment_size)
            checkpoints = np.frombuffer(
                block, _checkpoint_dtype(num_lanes), num_segments, _HEADER.size
            )
            words = np.frombuffer(
                block, "<u4", offset=_HEADER.size + checkpoints.nbytes
            )
        except (struct.error, ValueError, ZeroDivisionError) as error:
            raise CorruptBlockError(
                "the block does not have the layout it declares"
            ) from error
        if (magic, checksum) != (_MAGIC, self.checksum):
            raise CorruptBlockError(
                "the block was not written with this frequency table"
            )

        end = num_ids if end is None else min(end, num_ids)
        decoded = [np.empty(0, ID_TYPE)]
        for id_offset in range(start - start % segment_size, end, segment_size):
            word_offset, expected_crc, states = checkpoints[id_offset // segment_size]
            length = min(segment_size, num_ids - id_offset)
            segment = self._decode_segment(states.copy(), words[word_offset:], length)
            if zlib.crc32(segment) != expected_crc:
                raise CorruptBlockError(
                    f"the ids from {id_offset} do not match their checksum"
                )
            decoded.append(segment[max(start - id_offset, 0) : end - id_offset])
        return np.concatenate(decoded)

    def _encode_segment(self, ids: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Encode ids in reverse, updating ``states`` in place, and return the emitted words."""
        emitted = []
        for start in reversed(range(0, len(ids), len(states))):
            symbols = ids[start : start + len(states)]
            slots = self.slots.take(symbols)
            state = states[: len(symbols)]
            overflow_lanes = (state >= slots << (_STATE_BITS - self._bits)).nonzero()[0]
            emitted.append(state[overflow_lanes])
            state[overflow_lanes] = emitted[-1] >> _WORD_BITS
            quotient = state // slots
            state += (
                self._first_slots.take(symbols)
                + (quotient << self._bits)
                - quotient * slots
            )
        return np.concatenate(emitted[::-1]).astype("<u4")

    def _decode_segment(
        self, states: np.ndarray, words: np.ndarray, num_ids: int
    ) -> np.ndarray:
        ids = np.empty(num_ids, ID_TYPE)
        for start in range(0, num_ids, len(states)):
            state = states[: num_ids - start]
            slot = state & ((1 << self._bits) - 1)
            ids[start : start + len(state)] = symbols = self._owners.take(
                slot.view(np.int64)
            )
            state >>= self._bits
            state *= self.slots.take(symbols)
            state += slot - self._first_slots.take(symbols)
            underflow_lanes = (state < _MIN_STATE).nonzero()[0]
            if len(underflow_lanes) > len(words):
                raise CorruptBlockError("the block ends early")
            state[underflow_lanes] = (
                state[underflow_lanes] << _WORD_BITS | words[: len(underflow_lanes)]
            )
            words = words[len(underflow_lanes) :]
        return ids

    @cached_property
    def _owners(self) -> np.ndarray:
        """Lookup table from slot to token id."""
        return np.repeat(
            np.arange(len(self.slots), dtype=np.int32), self.slots.view(np.int64)
        )


def _checkpoint_dtype(num_lanes: int) -> np.dtype:
    return np.dtype(
        [("words_before", "<u4"), ("checksum", "<u4"), ("states", "<u8", (num_lanes,))]
    )
