"""A minimal perfect hash over the digests of one shard (BBHash; Limasset et al., 2017).

Each level is a bit array with a bit set wherever exactly one key hashes; colliding keys are rehashed
at the next level. A key's slot is the number of set bits before its own, so `n` keys map to slots
0 to `n - 1` using under four bits per key. A key is a row of four unsigned 64-bit words.
"""

from collections.abc import Sequence

import numpy as np

from skytally.llm.arrays import mix64

NO_SLOT = -1

_BITS_PER_KEY = 2


def _bit_positions(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    state = np.full(len(keys), level + 1, np.uint64)
    for word in keys.T:
        state = mix64(mix64(state) ^ word)
    return (state % num_bits).astype(np.intp)


def build_levels(keys: np.ndarray) -> list[bytes]:
    """Build the bit arrays of a perfect hash. The keys must be distinct."""
    levels: list[bytes] = []
    while len(keys):
        num_bits = 64 * (1 + _BITS_PER_KEY * len(keys) // 64)
        positions = _bit_positions(keys, len(levels), num_bits)
        has_single_key = np.bincount(positions, minlength=num_bits) == 1
        levels.append(np.packbits(has_single_key).tobytes())
        keys = keys[~has_single_key[positions]]
    return levels


def lookup_slots(keys: np.ndarray, levels: Sequence[bytes]) -> np.ndarray:
    """Return each key's slot. An unknown key maps to `NO_SLOT` or to another key's slot."""
    slots = np.full(len(keys), NO_SLOT)
    pending, slot_offset = np.arange(len(keys)), 0
    for level, packed in enumerate(levels):
        bitmap = np.unpackbits(np.frombuffer(packed, np.uint8)).astype(bool)
        positions = _bit_positions(keys[pending], level, len(bitmap))
        matched = bitmap[positions]
        slots[pending[matched]] = (
            slot_offset + np.cumsum(bitmap)[positions[matched]] - 1
        )
        pending = pending[~matched]
        slot_offset = slot_offset + bitmap.sum()
    return slots
