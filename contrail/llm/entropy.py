"""Range asymmetric numeral system for blocks of token ids, vectorised over lanes.

One static frequency table serves all blocks. In a block, ids are dealt to lanes in
turn and all lanes step together; a block stores the lanes' end states and decodes
without any other block.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

SCALE_BITS = 20
_LOW = np.uint64(1 << 31)
_SCALE, _WORD = np.uint64(SCALE_BITS), np.uint64(32)


class FrequencyTable(NamedTuple):
    """Slots of each id out of 2^SCALE_BITS, and the first slot of each."""

    share: np.ndarray
    first: np.ndarray

    def slots(self) -> np.ndarray:
        """The id that owns each slot."""
        return np.repeat(np.arange(len(self.share), dtype=np.uint32), self.share.astype(np.int64))


def frequency_table(counts: np.ndarray) -> FrequencyTable:
    """Scale counts to 2^SCALE_BITS slots; every id that occurs gets one at least."""
    size = 1 << SCALE_BITS
    present = np.flatnonzero(counts)
    if len(present) > size:
        raise ValueError(f"more than {size} different ids")
    share = np.zeros(len(counts), dtype=np.int64)
    if len(present):
        exact = counts[present] / counts[present].sum() * (size - len(present))
        share[present] = 1 + np.floor(exact).astype(np.int64)
        share[present[np.argmax(counts[present])]] += size - share.sum()
    return table_from_shares(share)


def table_from_shares(share: np.ndarray) -> FrequencyTable:
    return FrequencyTable(share.astype(np.uint64), (np.cumsum(share) - share).astype(np.uint64))


def _lanes(size: int) -> int:
    return int(np.clip(size // 256, 1, 4096))


def encode(ids: np.ndarray, table: FrequencyTable) -> tuple[bytes, bytes]:
    """(words, end states) of one block."""
    lanes = _lanes(len(ids))
    state = np.full(lanes, _LOW)
    words = []
    for start in range((len(ids) - 1) // lanes * lanes if len(ids) else -1, -1, -lanes):
        row = ids[start:start + lanes]
        x, share = state[:len(row)], table.share[row]
        full = x >= share << np.uint64(63 - SCALE_BITS)
        words.append(x[full].astype("<u4"))
        x = np.where(full, x >> _WORD, x)
        quotient = x // share
        state[:len(row)] = (quotient << _SCALE) + (x - quotient * share) + table.first[row]
    return b"".join(w.tobytes() for w in reversed(words)), state.astype("<u8").tobytes()


def decode(words: bytes, states: bytes, size: int, table: FrequencyTable, slots: np.ndarray) -> np.ndarray:
    """The `size` ids of a block; `slots` is `table.slots()`."""
    state = np.frombuffer(states, dtype="<u8").astype(np.uint64)
    stream = np.frombuffer(words, dtype="<u4").astype(np.uint64)
    ids, lanes, read = np.empty(size, dtype=np.uint32), len(state), 0
    for start in range(0, size, lanes):
        x = state[:min(lanes, size - start)]
        slot = x & np.uint64((1 << SCALE_BITS) - 1)
        row = slots[slot]
        ids[start:start + len(x)] = row
        x = table.share[row] * (x >> _SCALE) + slot - table.first[row]
        low = np.flatnonzero(x < _LOW)
        x[low] = (x[low] << _WORD) | stream[read:read + len(low)]
        read += len(low)
        state[:len(x)] = x
    return ids
