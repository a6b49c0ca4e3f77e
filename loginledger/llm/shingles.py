"""Sets of word shingles as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WORDS = 5
#: Texts hashed together hold about this many bytes.
CHUNK_BYTES = 1_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_PLACES = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F,
                    0xE7037ED1A0B428DB], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random number for each byte; 0 for white space, and one number for both cases of A to Z.
_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
_BYTES[65:91] = _BYTES[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_BYTES[_SPACE] = 0


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def chunks(texts: list[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """(index of the first text, encoded texts) of about CHUNK_BYTES each."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(held[-1])
        if size >= CHUNK_BYTES:
            yield first, held
            first, held, size = i + 1, [], 0
    if held:
        yield first, held


def shingle_sets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(owner, hash) of the distinct shingles of all texts, sorted by both.

    A text's shingles are its runs of five words; one with fewer words has its
    whole sequence as one shingle, and one without words has none.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    space = _SPACE[data]
    starts = np.flatnonzero(~space & np.r_[True, space[:-1]])
    ends = np.flatnonzero(space & np.r_[False, ~space[:-1]])
    sums = np.r_[np.uint64(0), np.cumsum(_BYTES[data] * _powers(_STEP, len(data)), dtype=np.uint64)]
    words = mix((sums[ends] - sums[starts]) * _powers(_BACK, len(data))[starts])
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    owners = np.searchsorted(text_ends, starts, "right")
    per_text = np.bincount(owners, minlength=len(texts))

    full = max(0, len(words) - WORDS + 1)
    runs = sum((words[i:full + i] * _PLACES[i] for i in range(WORDS)), np.zeros(full, dtype=np.uint64))
    whole = owners[:full] == owners[WORDS - 1:] if full else np.zeros(0, dtype=bool)
    hashes, of = [mix(runs[whole])], [owners[:full][whole]]
    firsts = np.cumsum(per_text) - per_text
    for text in np.flatnonzero((per_text > 0) & (per_text < WORDS)):
        own = words[firsts[text]:firsts[text] + per_text[text]]
        hashes.append(mix(np.array([(own * _PLACES[:len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))])))
        of.append(np.array([text]))
    hashes, of = np.concatenate(hashes), np.concatenate(of)
    order = np.lexsort((hashes, of))
    hashes, of = hashes[order], of[order]
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (of[1:] != of[:-1])][:len(of)]
    return of[new], hashes[new]
