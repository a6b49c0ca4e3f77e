"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator

import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginledger.llm.text_batches import map_texts

#: How the rank files' vocabulary splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts longer than this are encoded in parts of about this many characters.
PART_LENGTH = 50_000
# No match of the split pattern holds a letter or digit followed by a space.
SAFE_CUT = re.compile(r"(?<=[A-Za-z0-9]) ")
# The library's pattern engine gives up on about a million white-space characters in a row.  Such a run is one
# match of the split pattern, but for its last character where text follows.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_SPACE = re.compile(rf"(?<![{SPACE}])([{SPACE}]{{10000,}})(?=[{SPACE}][^{SPACE}]|\Z)")


@functools.cache
def load_encoding(rank_file: str) -> tiktoken.Encoding:
    """The encoding of a rank file (lines of base64 token and rank), without special tokens."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("local", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def cut_text(text: str, length: int = PART_LENGTH) -> Iterator[str]:
    """``text`` in parts that encode to the same ids as the whole.

    A part ends at the first safe boundary after ``length`` characters, or with the text.
    """
    start = 0
    while len(text) - start > length and (cut := SAFE_CUT.search(text, start + length)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(encoding: tiktoken.Encoding, text: str) -> list[int]:
    if len(text) <= PART_LENGTH:
        return encoding.encode_ordinary(text)
    ids: list[int] = []
    for part in cut_text(text):
        for k, piece in enumerate(LONG_SPACE.split(part)):  # every second piece is a run
            ids += encoding._encode_single_piece(piece) if k % 2 else encoding.encode_ordinary(piece)
    return ids


def encode_documents(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns ``id_col``, ``n_tokens``, ``ids`` (decimal ids joined by one space)
    and ``decoded`` (the bytes that the ids stand for, not read as characters,
    so ids that end inside a character lose nothing).  A NULL text counts as
    empty and has no ids; NULL and repeated document ids are passed through.
    """
    def encode(texts: list[str | None]):
        encoding = load_encoding(rank_file)
        coded = [encode_text(encoding, text or "") for text in texts]
        return None, ([len(ids) for ids in coded], [" ".join(map(str, ids)) for ids in coded],
                      [encoding.decode_bytes(ids) for ids in coded])

    return map_texts(docs, text_col, [id_col], {"n_tokens": "long", "ids": "string", "decoded": "binary"}, encode)


def round_trip_digests(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """SHA-256 of the ids and of the decoded bytes of every text.

    Returns ``id_col``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.
    """
    coded = encode_documents(docs, rank_file, id_col, text_col)
    return coded.select(id_col, "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
