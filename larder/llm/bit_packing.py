"""Fixed-width bit packing of token ids, by whole numpy arrays.

Ids are packed in groups of 64, so a group takes as many 64-bit words as an id
has bits and every group starts at a word. Any range of groups can be unpacked
alone.
"""

from __future__ import annotations

import numpy as np

GROUP = 64


def bits_for(vocabulary: int) -> int:
    """The fewest bits that hold every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> np.ndarray:
    """64-bit words; the last group is filled up with zeros."""
    lanes = np.zeros(-(-len(ids) // GROUP) * GROUP, np.uint64)
    lanes[: len(ids)] = ids
    lanes = lanes.reshape(-1, GROUP)
    words = np.zeros((len(lanes), bits), np.uint64)
    for lane in range(GROUP):
        word, shift = divmod(lane * bits, 64)
        words[:, word] |= lanes[:, lane] << np.uint64(shift)
        if shift + bits > 64:
            words[:, word + 1] |= lanes[:, lane] >> np.uint64(64 - shift)
    return words.reshape(-1)


def unpack(words: np.ndarray, bits: int) -> np.ndarray:
    """All ids of whole groups, as unsigned 32-bit integers."""
    words = words.reshape(-1, bits)
    ids = np.empty((len(words), GROUP), np.uint32)
    mask = np.uint64((1 << bits) - 1)
    for lane in range(GROUP):
        word, shift = divmod(lane * bits, 64)
        found = words[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            found = found | (words[:, word + 1] << np.uint64(64 - shift))
        ids[:, lane] = found & mask
    return ids.reshape(-1)
