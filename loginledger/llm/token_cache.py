"""Fast byte-level BPE with the tokenizers library inside Spark tasks.

The vocabulary's split pattern never joins a non-space character with a
following single space, so a text may be cut there and each word encoded on
its own with the same ids.  Words recur, so a bounded cache of encoded words
saves most of the work.  It is asked once for each different word of some texts;
their ids are then put together for all texts at once.

Letters, the punctuation behind them and a single line break are split from each
other too.  Words are therefore cached without their punctuation, and the
library's model gets them already split.
"""

from __future__ import annotations

import functools
import os
import re
import struct
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
SPACE_FIRST, SPACE_LAST = re.compile(r" \s"), re.compile(r"\s ")
#: Latin and Cyrillic letters with punctuation behind them, and the same again on the next line.
_LETTERS, _MARKS = "[A-Za-zÀ-ÖØ-öø-ʯЀ-ҁ]{1,30}", r"[!-/:-@\[-`{-~]{0,9}"
SIMPLE_WORD = re.compile(f"({_LETTERS})({_MARKS})(?:(\n)({_LETTERS})({_MARKS}))?")
#: How byte-level vocabularies write each byte: as itself where that can be seen, else as a later character. NUL parts words here.
_SEEN = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_SIGNS = [(chr(b), chr(256 + i)) for i, b in enumerate(sorted({*range(256)} - {*_SEEN})) if b]
#: A Python worker keeps these between tasks, at some 220 bytes each.
MAX_CACHED_WORDS = 500_000
MAX_CACHED_LENGTH = 40
JOINED_WORDS = 2_000


class WordEncoder:
    """Encodes whole texts as little-endian unsigned 32-bit ids."""

    def __init__(self, tokenizer_file: str, max_words: int = MAX_CACHED_WORDS):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.opens_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.opens_word[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.max_words = max_words
        #: Ids of pieces with a space before them, and of others.
        self.words: dict[str, bytes] = {}
        self.unspaced: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype="<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> Iterable[tuple[str, bytes]]:
        """Ids of each word with a space before it; many words per call of the library."""
        for at in range(0, len(words), JOINED_WORDS):
            part = words[at:at + JOINED_WORDS]
            ids = self._ids([" " + " ".join(part)])[0]
            starts = np.flatnonzero(self.opens_word[ids])
            if len(starts) == len(part):
                data, cuts = ids.tobytes(), [*(starts * 4).tolist(), len(ids) * 4]
                yield from zip(part, (data[a:b] for a, b in zip(cuts, cuts[1:])))
            else:
                yield from zip(part, (x.tobytes() for x in self._ids([" " + w for w in part])))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of every text, as bytes; None counts as empty."""
        out: list[bytes] = [b""] * len(texts)
        plain, spaced = [], []
        for i, text in enumerate(texts):
            if text:
                # Runs of white space stay whole.
                runs = text[-1] == " " or SPACE_FIRST.search(text) or SPACE_LAST.search(text)
                (spaced if runs else plain).append(i)
        cut = pc.split_pattern(pa.array([texts[i] for i in plain], pa.large_string()), " ")
        cut_spaced = pa.array([SAFE_CUT.split(texts[i]) for i in spaced], cut.type)
        for rows, words in ((plain, cut), (spaced, cut_spaced)):
            for i, ids in zip(rows, self._encode_cut(words)):
                out[i] = ids
        return out

    def _encode_cut(self, texts: pa.ListArray) -> Iterable[bytes]:
        """The ids of texts that are lists of words, each but the first with a space before it."""
        if not len(texts):
            return []
        words, ends = texts.flatten(), np.cumsum(np.asarray(texts.value_lengths()))
        first = np.zeros(len(words), dtype=bool)
        first[np.append(0, ends[:-1])] = True
        later = words.filter(pa.array(~first)).dictionary_encode()
        ids = self._known_ids(later.dictionary.to_numpy(zero_copy_only=False).tolist())
        place = np.empty(len(words), dtype=np.int64)
        place[~first] = np.asarray(later.indices)
        place[first] = len(ids) + np.arange(len(texts))
        ids += [x.tobytes() for x in self._ids(words.filter(pa.array(first)).to_pylist())]

        _, offsets, joined = pa.array(ids, pa.large_binary()).take(pa.array(place)).buffers()
        cuts, joined = np.frombuffer(offsets, dtype=np.int64)[np.append(0, ends)].tolist(), memoryview(joined or b"")
        return [bytes(joined[a:b]) for a, b in zip(cuts, cuts[1:])]

    def _known_ids(self, words: list[str]) -> list[bytes]:
        """The ids of different words with a space before each, from the cache where it has them."""
        known = self.words
        if len(known) + len(self.unspaced) > self.max_words:
            known.clear()
            self.unspaced.clear()
        ids = list(map(known.get, words))
        missing = [i for i, found in enumerate(ids) if found is None]
        simple = [(i, match.groups("")) for i in missing if (match := SIMPLE_WORD.fullmatch(words[i]))]
        self._add(known, {parts[0] for _, parts in simple}, " ")
        unspaced = self.unspaced
        self._add(unspaced, {part for _, parts in simple for part in parts[1:]}, "")
        for i, (word, marks, line_break, next_word, next_marks) in simple:
            ids[i] = known[word] + unspaced[marks]
            if line_break:
                ids[i] += unspaced[line_break] + unspaced[next_word] + unspaced[next_marks]
        other = [i for i in missing if ids[i] is None]
        joined = [i for i in other if " " not in words[i]]
        for i, (word, found) in zip(joined, self._encode_words([words[i] for i in joined])):
            ids[i] = found
            if len(word) <= MAX_CACHED_LENGTH:
                known[word] = found
        spaced = [i for i in other if " " in words[i]]
        for at in range(0, len(spaced), JOINED_WORDS):
            part = spaced[at:at + JOINED_WORDS]
            for i, found in zip(part, self._ids([" " + words[i] for i in part])):
                ids[i] = found.tobytes()
        return ids

    def _add(self, known: dict[str, bytes], pieces: set[str], before: str) -> None:
        """Put the ids of ``pieces``, which the split pattern leaves whole, beside those that are ``known``."""
        new = [piece for piece in pieces if piece not in known]
        signs = "\0".join([before + piece for piece in new]).encode().decode("latin-1")
        for byte, sign in BYTE_SIGNS:
            signs = signs.replace(byte, sign)
        tokenize = self.tokenizer.model.tokenize
        for piece, written in zip(new, signs.split("\0")):
            ids = [token.id for token in tokenize(written)] if written else []
            known[piece] = struct.pack(f"<{len(ids)}I", *ids)


@functools.cache
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of this Python worker, kept between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(tokenizer_file)
