"""The words of a batch of texts as flat arrays, for operators that run NumPy inside their tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 4 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that each part has about `CHUNK_BYTES` of `text` or one long text more."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        chunk_of_row = (np.cumsum(lengths) - lengths) // CHUNK_BYTES
        starts = np.flatnonzero(np.diff(chunk_of_row, prepend=-1))
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of several consecutive lists starts, given their lengths, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def to_list_array(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Flat values as a column of lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


@dataclass(frozen=True)
class Words:
    """All words of some texts in order; those of text `i` are `values[bounds[i]:bounds[i + 1]]`."""

    values: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts, none of them null, at ASCII white space."""
        pieces = pc.ascii_split_whitespace(texts.cast(pa.string()))
        flat = pieces.flatten()
        is_word = pc.binary_length(flat).to_numpy() > 0
        return cls(
            flat.filter(is_word), lengths_to_offsets(is_word)[pieces.offsets.to_numpy()]
        )

    def text_numbers(self) -> np.ndarray:
        """For each word, the text that it stands in."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        encoded = self.values.dictionary_encode()
        distinct = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashed = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )
        return hashed[encoded.indices.to_numpy()]

    def passages(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The words from each start up to its end, joined by single spaces."""
        bounds = lengths_to_offsets(ends - starts)
        taken = np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], ends - starts)
        return pc.binary_join(to_list_array(self.values.take(taken), bounds), " ")


def hash_ngrams(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """A non-negative 63-bit hash of every `length` consecutive words."""
    count = max(len(word_hashes) - length + 1, 0)
    grams = np.zeros(count, np.uint64)
    for step in range(length):
        grams ^= word_hashes[step : step + count]
        grams *= _MULTIPLIER
    return (grams >> np.uint64(1)).astype(np.int64)
