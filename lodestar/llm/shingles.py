"""Word shingles of a text as sorted 64-bit hashes, and reading of Arrow rows in bounded steps."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))
_S30, _S27, _S31 = (np.uint64(x) for x in (30, 27, 31))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    h = (h ^ (h >> _S30)) * _B
    h = (h ^ (h >> _S27)) * _C
    return h ^ (h >> _S31)


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles of ``width`` words.

    Words are runs without ASCII white space, with A-Z in lower case.  A text with fewer
    words is one shingle; without words the set is empty.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(width, len(words))
    shingles = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        shingles = mixed(shingles * _A + hashes[k : k + len(shingles)])
    return np.unique(shingles)


def values(column: pa.Array) -> Iterator:
    """The column's values as Python objects, a few rows at a time, as texts can be long."""
    for start in range(0, len(column), 128):
        yield from column.slice(start, 128).to_pylist()


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Join sorted batches so that no group of equal keys is split between two tables."""
    held: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        keys = held[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1], "left"))
        if cut:
            yield held.slice(0, cut).combine_chunks()
            held = held.slice(cut)
    if held is not None:
        yield held.combine_chunks()
