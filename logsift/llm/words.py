"""Words, shingles and their hashes over whole Arrow string columns, without a Python loop over words.

A word's hash joins two polynomials over its bytes, modulo two primes, taken from running sums over all texts of a
slice, then mixed.  A-Z count as a-z.  Hashes are the same in every process and on every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in slices of about this many bytes; a longer text makes a slice of its own.
SLICE_BYTES = 4 << 20
#: Primes below 2**31, so that products fit in 62 bits, each with the base of its polynomial.
_FIELDS = ((2**31 - 1, 1_103_515_249), (2**31 - 19, 1_664_525_017))
_STEP = np.uint64(0xD6E8FEB86659FD93)

#: Spaces and control characters that separate words by white space.
WHITE_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Every ASCII character other than digits and letters; bytes from 0x80 on belong to words.
NOT_ALPHANUMERIC = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[tuple[int, int], np.ndarray] = {}


class Words(NamedTuple):
    """Words of several texts in order: text ``i`` has words ``first[i]`` to ``first[i + 1]``."""
    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit integers over all bits, one to one."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def _power(base: int, prime: int, n: int) -> np.ndarray:
    """``base**k`` modulo ``prime`` for all ``k`` below ``n``."""
    known = _powers.get((base, prime))
    if known is None or len(known) < n:
        known = np.ones(max(n, SLICE_BYTES + 2), np.uint32)
        done = 1
        while done < len(known):
            more = known[done:2 * done]
            more[:] = known[:len(more)] * np.uint64(pow(base, done, prime)) % np.uint64(prime)
            done *= 2
        if n <= SLICE_BYTES + 2:  # those of longer texts are computed again
            _powers[base, prime] = known
    return known[:n]


def _polynomials(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """One number for each range of bytes, which does not depend on where it lies."""
    out = np.zeros(len(starts), np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    for prime, base in _FIELDS:
        p, terms = np.uint64(prime), sums[1:]
        np.add(data, np.uint64(1), out=terms)
        terms *= _power(base, prime, len(data))
        terms %= p
        np.cumsum(terms, out=terms)
        out = out << np.uint64(31) | (sums[stops] - sums[starts]) % p * _power(pow(base, -1, prime), prime, len(data) + 1)[starts] % p
    return out


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges ``(from, to)`` that hold about ``most`` bytes of text each."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    at = 0
    while at < len(sizes):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield at, to
        at = to


def split_words(texts: pa.Array, separators: np.ndarray) -> Words:
    """Hashes and byte positions of the words of ``texts``; null and empty texts have none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    n = len(texts)
    if n == 0:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), np.zeros(1, np.int64), none, none, np.zeros(1, np.int64))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
    size = int(offsets[-1] - offsets[0])
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if size else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    low = _LOWER[data]
    inside = np.zeros(size + 2, bool)
    inside[1:-1] = ~separators[low]
    edge = np.zeros(size + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (edge[:-1] | ~inside[:-2]))
    stops = np.flatnonzero(inside[1:-1] & (edge[1:] | ~inside[2:])) + 1
    return Words(mixed(_polynomials(low, starts, stops)), np.searchsorted(starts, offsets), starts, stops, offsets)


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes per text, sorted, one text after the other, with each text's first index.

    A text of fewer words than ``width`` has its whole word sequence as one shingle; one without words has none.
    """
    hashes, first = words.hashes, words.first
    full = max(0, len(hashes) - width + 1)
    rolled = np.zeros(full, np.uint64)
    for k in range(width):
        rolled = rolled * _STEP + hashes[k:k + full]
    rolled = mixed(rolled)
    sets = []
    for begin, end in zip(first[:-1], first[1:], strict=True):
        if end - begin >= width:
            own = np.sort(rolled[begin:end - width + 1])
            sets.append(own[np.r_[True, own[1:] != own[:-1]]])
        elif end > begin:
            short = np.zeros(1, np.uint64)
            for h in hashes[begin:end]:
                short = short * _STEP + h
            sets.append(mixed(short + np.uint64(end - begin)))
        else:
            sets.append(np.zeros(0, np.uint64))
    sizes = np.array([len(s) for s in sets], np.int64)
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), np.r_[0, np.cumsum(sizes)]
