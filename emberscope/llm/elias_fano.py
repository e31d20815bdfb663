"""Elias-Fano encoding: ``n`` sorted integers below ``u`` in about ``2 + log2(u / n)`` bits each.

The low bits of each value are stored verbatim. Value ``i`` also sets bit ``high + i`` of a bit
vector, so its high bits equal the position of the ``i``-th set bit minus ``i``. The position of
every 256th set bit is stored as a 32-bit sample, so a *select* query needs only a short scan.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

from emberscope.llm.arrays import counts_to_offsets

_SAMPLE_EVERY = 256
# Header fields: value count, first value, low bits per value, and bit vector size in bytes.
_HEADER = "<IqBI"


@dataclass(frozen=True)
class EliasFano:
    """An encoded non-empty, non-decreasing sequence of signed 64-bit integers."""

    count: int
    first: int
    low_bits: int
    samples: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-empty sorted array of fewer than 2**30 values."""
        values = np.asarray(values, np.int64)
        if not 0 < len(values) < 1 << 30 or np.any(values[1:] < values[:-1]):
            raise ValueError("expected 1 to 2**30 - 1 values in ascending order")
        offsets = (values - values[0]).astype("<u8")
        low_bits = max((int(offsets[-1]) // len(values)).bit_length() - 1, 0)
        bits = np.unpackbits(
            offsets.view(np.uint8).reshape(-1, 8), 1, low_bits, "little"
        )
        set_positions = (offsets >> low_bits).astype(np.int64) + np.arange(len(values))
        bit_vector = np.zeros(set_positions[-1] + 1, bool)
        bit_vector[set_positions] = True
        lows, highs = (
            np.packbits(part, bitorder="little") for part in (bits, bit_vector)
        )
        samples = set_positions[::_SAMPLE_EVERY].astype("<u4")
        return cls(len(values), int(values[0]), low_bits, samples, lows, highs)

    def select(self, start: int, stop: int) -> np.ndarray:
        """Return the values at indices ``[start, stop)`` without decoding the whole sequence."""
        if not 0 <= start < stop <= self.count:
            raise IndexError(f"no values {start}:{stop} among {self.count}")
        start_sample, num_skipped = divmod(start, _SAMPLE_EVERY)
        end_sample = -(-stop // _SAMPLE_EVERY)
        begin = int(self.samples[start_sample])
        end = (
            int(self.samples[end_sample]) // 8 + 1
            if end_sample < len(self.samples)
            else None
        )
        bit_vector = np.unpackbits(self.highs[begin // 8 : end], bitorder="little")[
            begin % 8 :
        ]
        set_positions = (
            begin + np.flatnonzero(bit_vector)[num_skipped : num_skipped + stop - start]
        )
        highs = (set_positions - np.arange(start, stop)).astype(np.uint64)

        begin = start * self.low_bits
        end = stop * self.low_bits
        bits = np.unpackbits(self.lows[begin // 8 : -(-end // 8)], bitorder="little")
        bits = bits[begin % 8 :][: end - begin].reshape(stop - start, self.low_bits)
        lows = bits @ (1 << np.arange(self.low_bits, dtype=np.uint64))
        return (highs << self.low_bits | lows).view(np.int64) + self.first

    def to_bytes(self) -> bytes:
        """Serialize the header, samples, low bits and bit vector in little-endian format."""
        header = struct.pack(
            _HEADER, self.count, self.first, self.low_bits, len(self.highs)
        )
        return b"".join([header, self.samples, self.lows, self.highs])

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        """Deserialize the output of :meth:`to_bytes` without copying or decoding the values."""
        count, first, low_bits, vector_bytes = struct.unpack_from(_HEADER, data)
        sizes = [
            4 * -(-count // _SAMPLE_EVERY),
            -(-count * low_bits // 8),
            vector_bytes,
        ]
        body = np.frombuffer(data, np.uint8, sum(sizes), struct.calcsize(_HEADER))
        samples, lows, highs = np.split(body, counts_to_offsets(sizes)[1:-1])
        return cls(count, first, low_bits, samples.view("<u4"), lows, highs)
