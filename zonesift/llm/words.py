"""Splitting and hashing the words of many texts at once, for use inside tasks.

No Python object is made per word. A task takes its rows a slice at a time, so its memory depends on the longest
document and not on the size of its partition.
"""

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 20
# What a row weighs besides its text, so that a slice of empty texts is bounded too.
ROW_BYTES = 128
SPACE = ord(" ")
# Words up to this length are hashed eight bytes at a time, all at once. Longer ones are hashed one by one.
SHORT_WORD_BYTES = 32

# The odd number nearest to 2^64 divided by the golden ratio, and the multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_translation_table(separators: str, fold_case: bool) -> bytes:
    """A table for ``bytes.translate`` that turns ASCII separators into spaces and, if asked, A-Z into a-z."""
    table = bytes.maketrans(separators.encode("ascii"), b" " * len(separators))
    return table.lower() if fold_case else table


CASE_SENSITIVE_TABLE = build_translation_table(string.whitespace, fold_case=False)
CASE_FOLDING_TABLE = build_translation_table(string.whitespace, fold_case=True)


class TokenizedTexts:
    """The words of some texts, numbered through: text ``i`` has the words from ``bounds[i]`` up to ``bounds[i + 1]``.

    ``starts`` and ``lengths`` locate each word in ``data``, the translated bytes. A null text has no words.
    """

    def __init__(self, texts: pa.Array, table: bytes):
        raw = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        # The spaces at the end let the last word be loaded as eight bytes.
        self.data = np.frombuffer(
            b" ".join([b"", *raw, b" " * 8]).translate(table), np.uint8
        )
        inside = self.data != SPACE
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts = edges[0::2] + 1
        self.lengths = edges[1::2] - edges[0::2]
        self.bounds = np.searchsorted(
            self.starts, lengths_to_offsets([len(text) + 1 for text in raw])
        )
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        eights = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        heads = eights[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        hashes = mix(heads + self.lengths.view(np.uint64) * GOLDEN_RATIO_64)
        longer = np.flatnonzero(self.lengths > 8)
        for done in range(8, SHORT_WORD_BYTES, 8):
            left = self.lengths[longer] - done
            part = (
                eights[self.starts[longer] + done]
                & _LOW_BYTE_MASKS[np.minimum(left, 8)]
            )
            hashes[longer] = mix(hashes[longer] ^ part)
            longer = longer[left > 8]
        for word, start, length in zip(
            longer, self.starts[longer], self.lengths[longer]
        ):
            hashes[word] = xxhash.xxh3_64_intdigest(self.data[start : start + length])
        return hashes

    def spelled(self) -> tuple[bytes, np.ndarray]:
        """All words, each followed by one space, and the offset at which each begins. The last offset is the end."""
        inside = self.data != SPACE
        return self.data[1:][inside[1:] | inside[:-1]].tobytes(), lengths_to_offsets(
            self.lengths + 1
        )

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """The different words as bytes, each followed by one space, and for every word its place among them."""
        coded = to_binary_array(*self.spelled()).dictionary_encode()
        return coded.dictionary, coded.indices.to_numpy()


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices that hold about ``size`` bytes of ``column``. No row is cut and no slice is empty."""
    for batch in batches:
        weights = pc.binary_length(batch[column]).fill_null(0).to_numpy() + ROW_BYTES
        firsts = np.flatnonzero(
            np.diff(lengths_to_offsets(weights)[:-1] // size, prepend=-1)
        )
        for first, end in pairwise([*firsts, len(batch)]):
            yield batch.slice(first, end - first)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, so that every bit of the result depends on all of the input."""
    values = (values ^ (values >> 30)) * _HASH_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _HASH_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def gram_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` words from each position that has so many left."""
    count = max(len(word_hashes) - size + 1, 0)
    grams = word_hashes[:count].copy()
    for step in range(1, size):
        grams *= GOLDEN_RATIO_64
        grams += word_hashes[step : step + count]
    return mix(grams)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where each of some consecutive stretches begins, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all stretches ``start .. start + length - 1``, one stretch after another."""
    positions = (starts - lengths.cumsum() + lengths).repeat(lengths)
    positions += np.arange(len(positions))
    return positions


def to_binary_array(values: np.ndarray | bytes, bounds: np.ndarray) -> pa.Array:
    """An Arrow array whose element ``i`` holds the bytes of ``values[bounds[i] : bounds[i + 1]]``, without a copy."""
    byte_bounds = pa.array(bounds * memoryview(values).itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, byte_bounds.buffers()[1], pa.py_buffer(values)],
    )


def from_binary_array(
    column: pa.Array, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """The reverse of :func:`binary_array`: all values of a binary or string column, and the bounds of its elements."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, byte_bounds, data = column.buffers()
    bounds = np.frombuffer(byte_bounds, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize
