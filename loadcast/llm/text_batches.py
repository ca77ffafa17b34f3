"""Text columns in Arrow batches: bounded slices, and caches of work done per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
#: Smaller slices for hashing words, which takes many times the memory of the text.
HASHED_BYTES = 1 << 20


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that a slice holds about ``size`` bytes of text, or one longer row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // size
        starts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for first, end in zip(starts, starts[1:]):
            if end > first:
                yield batch.slice(first, end - first)


class WordCache:
    """Results per word, computed for the unseen words of a slice at once.

    Natural text repeats its words, so most of the work of a tokenizer is
    looked up.  The cache is emptied when ``limit`` words are reached, which
    costs repeated work but never changes a result.
    """

    def __init__(self, compute: Callable[[list[str]], list[bytes]], limit: int = 400_000):
        self.compute, self.limit, self.known = compute, limit, {}

    def of(self, texts: list[list[str]]) -> list[list[bytes]]:
        """The result of every word of every text."""
        if len(self.known) > self.limit:
            self.known = {}
        known = self.known
        unseen = list({word for words in texts for word in words if word not in known})
        known.update(zip(unseen, self.compute(unseen)))
        return [[known[word] for word in words] for words in texts]
