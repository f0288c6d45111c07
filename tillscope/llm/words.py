"""Words of whole Arrow batches as 64-bit hashes, computed with numpy.

A word is a longest run of bytes of one class; what belongs to a class is given
by a table of 256 entries, in which A-Z are folded to a-z.  UTF-8 bytes of
characters outside ASCII are all 128 or more, so classes that treat these
characters alike can be decided byte by byte.

The hash of a word is a polynomial over its bytes, each replaced by a fixed
random 64-bit number.  Prefix sums give it for all words of a block at once;
multiplying by the inverse of the base's power makes it independent of the
place of the word.  Equal words have equal hashes; different ones collide with
a chance of about 2**-50.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_RANDOM = np.random.default_rng(20_240_501)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Random odd multipliers, one for each place in an n-gram.
_PLACES = _RANDOM.integers(0, 1 << 63, 32, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Bytes of text handled at once; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20


class ByteClasses(NamedTuple):
    """Class of each byte (0: between words) and the number that stands for it in hashes."""

    kind: np.ndarray
    code: np.ndarray


def byte_classes(kinds: dict[int, int]) -> ByteClasses:
    """Classes from a mapping of byte to class; upper-case letters take their lower-case number."""
    kind = np.zeros(256, np.uint8)
    for byte, value in kinds.items():
        kind[byte] = value
    code = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    code[65:91] = code[97:123]
    return ByteClasses(kind, code)


#: Runs of anything but white space (space and the control characters 9 to 13).
BLANK_SEPARATED = byte_classes({b: 1 for b in range(256) if b != 32 and not 9 <= b <= 13})
#: Runs of ASCII letters and digits and of characters outside ASCII.
ALPHANUMERIC = byte_classes({b: 1 for b in range(256) if b >= 128 or chr(b).isalnum()})
#: As before, with runs of other visible ASCII characters as words of their own.
WITH_PUNCTUATION = byte_classes(
    {b: 1 if b >= 128 or chr(b).isalnum() else 2 for b in range(33, 256) if b != 127}
)


class Block(NamedTuple):
    """Words of the texts ``first`` to ``first + len(edges) - 2`` of a batch.

    Those of the i-th of these texts are ``hashes[edges[i]:edges[i + 1]]``;
    ``starts`` and ``ends`` are byte offsets in ``data``.
    """

    first: int
    edges: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers whose output bits all look random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the base and of its inverse, extended as longer blocks come."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def of(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(n + 1, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up, self.down


_POWERS = _Powers()


def blocks(texts: pa.Array, classes: ByteClasses) -> Iterator[Block]:
    """Word hashes of string array ``texts``, in blocks of bounded size; null has no words."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        part = data[offsets[first] : offsets[last]]
        yield _block(first, part, offsets[first : last + 1] - offsets[first], classes)
        first = last


def _block(first: int, data: np.ndarray, texts: np.ndarray, classes: ByteClasses) -> Block:
    kind = classes.kind[data]
    change = np.ones(len(data) + 1, bool)
    if len(data):
        change[1:-1] = kind[1:] != kind[:-1]
    change[texts] = True
    bounds = np.flatnonzero(change)
    runs = np.flatnonzero(kind[bounds[:-1]]) if len(data) else np.zeros(0, np.int64)
    starts, ends = bounds[runs], bounds[runs + 1]
    up, down = _POWERS.of(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(classes.code[data] * up[: len(data)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * down[starts])
    return Block(first, np.searchsorted(starts, texts), hashes, starts, ends, data)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the ``len(hashes) - n + 1`` runs of ``n`` words, none if there are fewer words."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(n):
        total += hashes[i : i + count] * _PLACES[i]
    return mixed(total)


def whole(hashes: np.ndarray) -> np.ndarray:
    """One hash of a short word sequence taken whole; its length counts, so no n-gram equals it."""
    return mixed(np.array([len(hashes)], np.uint64) + np.sum(hashes * _PLACES[: len(hashes)], dtype=np.uint64))
