"""Vectorized 64-bit hashing of words and word n-grams for batches of texts."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from punctua.llm.batches import sizes_to_offsets, byte_view

# Words are delimited by ASCII whitespace.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


class Hashes(NamedTuple):
    """The flattened hashes of a batch of texts, with the number of hashes per text."""

    values: np.ndarray
    counts: np.ndarray

    def bounds(self) -> np.ndarray:
        return sizes_to_offsets(self.counts)

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def remaining(self) -> np.ndarray:
        """Return, for each hash, the number of hashes left in its text, including itself."""
        return np.repeat(self.bounds()[1:], self.counts) - np.arange(len(self.values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so that each output bit depends on all input bits."""
    values = values.astype(np.uint64) + GOLDEN_GAMMA
    values ^= values >> 30
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def word_hashes(texts: pa.Array) -> Hashes:
    """Hash the words of each text in order. Null texts produce no hashes."""
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    data, offsets = byte_view(split.flatten())
    lengths = np.diff(offsets)
    is_word = lengths > 0
    counts = np.diff(sizes_to_offsets(is_word)[split.offsets.to_numpy()])
    starts = offsets[:-1][is_word]
    lengths = lengths[is_word]

    # Read each word in 8-byte blocks and shift out any bytes past its end.
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    n_blocks = (lengths + 7) // 8
    first_block = sizes_to_offsets(n_blocks)[:-1]
    word_idx = np.repeat(np.arange(len(starts)), n_blocks)
    block_offsets = (np.arange(len(word_idx)) - first_block[word_idx]) * 8
    bytes_left = (lengths[word_idx] - block_offsets).astype(np.uint64)
    blocks = uint64_view[starts[word_idx] + block_offsets] << (
        64 - 8 * np.minimum(bytes_left, 8)
    )
    return Hashes(
        np.add.reduceat(mix64(blocks + bytes_left * GOLDEN_GAMMA), first_block), counts
    )


def window_hashes(words: Hashes, width: int) -> np.ndarray:
    """Hash the ``width``-word window starting at each word, truncated at the end of its text."""
    remaining = words.remaining()
    hashes = words.values.copy()
    for step in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes[:-step] += words.values[step:] * (remaining[:-step] > step)
    return mix64(hashes)


def shingle_sets(texts: pa.Array, width: int) -> Hashes:
    """Return the sorted, distinct ``width``-word shingle hashes of each ASCII-lowercased text.

    A text with fewer than ``width`` words produces one shingle; a text with no words produces none.
    """
    words = word_hashes(pc.ascii_lower(texts))
    is_full_window = words.remaining() >= np.repeat(
        np.minimum(words.counts, width), words.counts
    )
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    shingles = Hashes(window_hashes(words, width)[is_full_window], counts)

    offsets = shingles.bounds()
    for start, end in pairwise(offsets.tolist()):
        shingles.values[start:end].sort()
    is_first = np.ones(len(shingles.values), bool)
    is_first[1:] = shingles.values[1:] != shingles.values[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return Hashes(
        shingles.values[is_first], np.diff(sizes_to_offsets(is_first)[offsets])
    )
