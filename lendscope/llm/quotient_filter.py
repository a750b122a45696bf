"""Counting quotient filters over 64-bit keys, without loss.

A key is permuted invertibly, which spreads keys evenly whatever they mean. Its upper bits are the
quotient: the slot it belongs to. Only the remaining bits are stored, in slot order, beside a small
counter. Since the permutation can be undone, a filter gives back exactly the keys that went in.
The very first bits name the filter's span, so that the keys of many filters are dealt out by span
and all filters of one span can be merged on their own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_FACTORS = (0xD6E8FEB86659FD93, 0xCA9B0A7EBA1DA115)
_HALF = np.uint64(32)
_LARGE = 255  # a one-byte counter of this value stands for the next one of ``large``


def permuted(keys: np.ndarray) -> np.ndarray:
    """A bijection of the 64-bit numbers in which every output bit depends on all input bits."""
    for factor in _FACTORS:
        keys = (keys ^ (keys >> _HALF)) * np.uint64(factor)
    return keys ^ (keys >> _HALF)


def restored(keys: np.ndarray) -> np.ndarray:
    """Undo ``permuted``."""
    for factor in reversed(_FACTORS):
        keys = (keys ^ (keys >> _HALF)) * np.uint64(pow(factor, -1, 1 << 64))
    return keys ^ (keys >> _HALF)


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order and the sum of each one's counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts


@dataclass(frozen=True)
class QuotientFilter:
    """Keys of one span (permuted, ascending) with their counts, packed."""

    slots: bytes  # number of keys in each slot
    remainders: bytes  # all last bytes first, then those before them: rounded keys have equal ones, which pack to nothing
    counts: bytes
    large: bytes

    @staticmethod
    def of(keys: np.ndarray, counts: np.ndarray, span_bits: int) -> QuotientFilter:
        slot_bits, rest = _bits(len(keys), span_bits)
        body = keys & np.uint64((1 << (64 - span_bits)) - 1)
        slots = np.bincount((body >> np.uint64(rest)).astype(np.int64), minlength=1 << slot_bits)
        remainders = (body & np.uint64((1 << rest) - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, : -(-rest // 8)].T
        return QuotientFilter(
            slots.astype("<u1" if slots.max(initial=0) < 256 else "<u8").tobytes(), remainders.tobytes(),
            np.minimum(counts, _LARGE).astype(np.uint8).tobytes(), counts[counts >= _LARGE].astype("<i8").tobytes(),
        )

    def items(self, span: int, span_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """The permuted keys in ascending order and their counts."""
        counts = np.frombuffer(self.counts, np.uint8).astype(np.int64)
        counts[counts == _LARGE] = np.frombuffer(self.large, "<i8")
        slot_bits, rest = _bits(len(counts), span_bits)
        slots = np.frombuffer(self.slots, "<u1" if len(self.slots) == 1 << slot_bits else "<u8")
        remainders = np.zeros((len(counts), 8), np.uint8)
        remainders[:, : -(-rest // 8)] = np.frombuffer(self.remainders, np.uint8).reshape(-(-rest // 8), len(counts)).T
        quotients = np.repeat(np.arange(1 << slot_bits, dtype=np.uint64), slots)
        keys = quotients << np.uint64(rest) | remainders.view("<u8")[:, 0]
        return keys | np.uint64(span << (64 - span_bits)), counts


def _bits(size: int, span_bits: int) -> tuple[int, int]:
    """Bits of the slot number, about one slot a key, and bits that remain to be stored."""
    slot_bits = min(size.bit_length(), 32)
    return slot_bits, 64 - span_bits - slot_bits
