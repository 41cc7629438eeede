"""Texts as Arrow and NumPy arrays, for the work inside a task."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 21

_CHUNK_VALUES = 1 << 15
_CHUNK_STRINGS = 1 << 11
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def iter_text_batches(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Runs of whole texts of about ``max_bytes``, with their rows. This bounds a task's memory. Null becomes empty."""
    texts = texts.fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    for rows in find_runs(ends // max_bytes):
        yield rows, texts[rows]


def find_runs(values: np.ndarray) -> list[slice]:
    """The stretches of equal neighbouring values."""
    bounds = [*np.flatnonzero(is_run_start(values)).tolist(), len(values)]
    return [slice(start, end) for start, end in zip(bounds, bounds[1:])]


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Marks the rows that differ from the row before them in some column."""
    first = np.ones(len(columns[0]), bool)
    first[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return first


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive stretches starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of some consecutive stretches, the number of its stretch."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All of ``range(start, start + length)``, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets of the texts in them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The raw bytes of ``values[offsets[i]:offsets[i + 1]]`` for each i."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash of two hashes that depends on their order."""
    return mix64(first * _GOLDEN_RATIO + second)


def sliding_reduce(
    values: np.ndarray,
    width: int,
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """One value for each ``width`` neighbours, in log(width) steps. ``merge`` must allow its halves to overlap.

    The steps run on one chunk at a time, so that their temporary arrays stay in the processor's cache.
    """
    result = np.empty(max(len(values) - width + 1, 0), values.dtype)
    for start in range(0, len(result), _CHUNK_VALUES):
        chunk = values[start : start + _CHUNK_VALUES + width - 1]
        covered = 1
        while covered < width:
            step = min(covered, width - covered)
            chunk = merge(chunk[:-step], chunk[step:])
            covered += step
        result[start : start + _CHUNK_VALUES] = chunk
    return result


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 128-bit hash of each string, as two rows of 64-bit halves."""
    strings, hashes = strings.cast(pa.large_binary()), np.empty(
        (2, len(strings)), np.uint64
    )
    for start in range(0, len(strings), _CHUNK_STRINGS):
        chunk = strings.slice(start, _CHUNK_STRINGS).to_numpy(zero_copy_only=False)
        digests = b"".join(map(xxhash.xxh3_128_digest, chunk))
        hashes[:, start : start + _CHUNK_STRINGS] = (
            np.frombuffer(digests, "<u8").reshape(-1, 2).T
        )
    return hashes


class TokenizedTexts(NamedTuple):
    """The words of some texts: ``vocabulary[codes[offsets[i]:offsets[i + 1]]]`` are those of text i."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts that are not null at ASCII white space."""
    pieces = pc.ascii_split_whitespace(texts)
    words = pieces.flatten()
    encoded = words.dictionary_encode()
    # White space at either end of a text leaves an empty piece.
    empty = np.flatnonzero(pc.equal(words, "").to_numpy(zero_copy_only=False))
    offsets = lengths_to_offsets(pc.list_value_length(pieces).to_numpy())
    codes = np.delete(encoded.indices.to_numpy(), empty)
    return TokenizedTexts(
        encoded.dictionary, codes, offsets - empty.searchsorted(offsets)
    )
