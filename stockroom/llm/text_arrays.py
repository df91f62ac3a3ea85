"""Words and shingles of many texts at once, as numpy arrays over UTF-8 bytes.

Arrow hands string columns over as one byte buffer with offsets.  These helpers
find the words of all its texts, hash them, and build hashed word shingles with
a fixed number of array passes, so no Python object is made for a word.  Blocks
of texts are kept to a few megabytes, so memory does not follow the batch size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
LONG_SPAN = 64

# Words are runs of bytes other than the space and the controls 9 to 13.
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly: every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Block:
    """The words of consecutive texts.

    ``data`` holds their bytes, text i being ``data[offsets[i]:offsets[i + 1]]``;
    word j spans ``data[starts[j]:ends[j]]``, and the words of text i are those
    from ``first[i]`` up to ``first[i + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """A 64-bit hash for each word with A-Z as a-z, of its first ``max_bytes`` bytes when given."""
        inside = ~_IS_SPACE[self.data]
        return _hash_spans(_LOWER[self.data], self.starts, inside, max_bytes)


def _hash_spans(data: np.ndarray, starts: np.ndarray, inside: np.ndarray | None = None,
                max_bytes: int | None = None) -> np.ndarray:
    """Hashes of the spans that begin at ``starts`` and end at the next one; bytes
    outside ``inside`` do not count."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    data = data[starts[0]:]
    lengths = np.diff(np.append(starts, starts[0] + len(data)))
    place = np.arange(len(data)) - np.repeat(starts - starts[0], lengths)
    values = (data.astype(np.uint64) + np.uint64(1)) * _powers(int(lengths.max()))[place]
    if inside is not None:
        values[~inside[starts[0]:]] = 0
    if max_bytes is not None:
        values[place >= max_bytes] = 0
    return mix(np.add.reduceat(values, starts - starts[0]))


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES, is_space: np.ndarray = _IS_SPACE) -> Iterator[tuple[int, Block]]:
    """Yield (number of the first text, Block) over a string array; null texts are empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block_bytes, side="right")) - 1)
        yield at, _block(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at], is_space)
        at = to


def _block(data: np.ndarray, offsets: np.ndarray, is_space: np.ndarray) -> Block:
    inside = ~is_space[data]
    begins, stops = inside.copy(), inside.copy()
    # A word begins after white space or where a text begins, and stops likewise.
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    begins[inner] = inside[inner]
    stops[inner - 1] = inside[inner - 1]
    starts = np.flatnonzero(begins)
    return Block(data, offsets, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def shingle_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed shingles of ``width`` words and, like ``first``, where each text's begin.

    A text of fewer words has its whole word sequence as its one shingle; a text
    without words has none.
    """
    count = np.diff(first)
    n = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    begin = np.concatenate([[0], np.cumsum(n)])
    if not begin[-1]:
        return np.zeros(0, dtype=np.uint64), begin
    at = np.repeat(first[:-1] - begin[:-1], n) + np.arange(begin[-1])
    weights = _powers(width + 1)[1:]
    padded = np.concatenate([words, np.zeros(width, dtype=np.uint64)])
    out = np.zeros(len(at), dtype=np.uint64)
    short = np.repeat(count, n)
    for k in range(width):
        part = padded[at + k] * weights[k]
        part[short <= k] = 0
        out += part
    return mix(out + np.minimum(short, width).astype(np.uint64)), begin


class SpanIds:
    """Token ids of whole texts from those of their distinct words.

    Texts are cut behind every word, so that each span is a word with the white
    space before it; ``encode`` gets the spans not seen before and returns the ids
    of each.  It suits vocabularies whose tokens never hold white space behind
    another character; white space that they do hold there is named in ``inner``
    and counts as part of a word.  At most ``MOST`` spans are remembered at a time.
    """

    MOST = 2_000_000

    def __init__(self, encode: Callable[[list[str]], Iterable[Sequence[int]]], inner: str = ""):
        self.encode = encode
        self.is_space = _IS_SPACE.copy()
        self.is_space[list(inner.encode())] = False
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)  # sorted hashes, and where their ids are
        self.at, self.count = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        self.pool = np.zeros(0, dtype=np.int32)

    def _learn(self, data: np.ndarray, cuts: np.ndarray, hashes: np.ndarray, first: np.ndarray) -> None:
        if len(self.known) > self.MOST:
            self._forget()
        place = np.searchsorted(self.known, hashes)
        new = np.ones(len(hashes), dtype=bool)
        old = place < len(self.known)
        new[old] = self.known[place[old]] != hashes[old]
        raw = data.tobytes()
        spans = [raw[a:b].decode() for a, b in zip(cuts[first[new]].tolist(), cuts[first[new] + 1].tolist())]
        ids = list(self.encode(spans))
        count = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        at = len(self.pool) + np.cumsum(count) - count
        self.pool = np.concatenate([self.pool, np.fromiter(chain.from_iterable(ids), np.int32, int(count.sum()))])
        self.known = np.insert(self.known, place[new], hashes[new])
        self.at, self.count = np.insert(self.at, place[new], at), np.insert(self.count, place[new], count)

    def blocks(self, texts: pa.Array, block_bytes: int = 2 * BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (number of the first text, ids, offsets): text i of the block has
        ``ids[offsets[i]:offsets[i + 1]]``."""
        for number, block in blocks(texts, block_bytes, self.is_space):
            cuts = np.sort(np.concatenate([block.offsets, block.ends]), kind="stable")
            cuts = cuts[np.append(True, cuts[1:] != cuts[:-1])]
            hashes = _hash_spans(block.data, cuts[:-1])
            # Sums of powers repeat among long regular spans, so those get a stronger hash.
            for i in np.flatnonzero(np.diff(cuts) > LONG_SPAN).tolist():
                digest = blake2b(block.data[cuts[i]:cuts[i + 1]], digest_size=8).digest()
                hashes[i] = int.from_bytes(digest, "little")
            distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
            self._learn(block.data, cuts, distinct, first)
            slot = np.searchsorted(self.known, distinct)[which]
            count = self.count[slot]
            ends = np.concatenate([[0], np.cumsum(count)])
            ids = self.pool[np.repeat(self.at[slot] - ends[:-1], count) + np.arange(ends[-1])]
            yield number, ids, ends[np.searchsorted(cuts, block.offsets)]
