"""Pack documents into training sequences so that similar documents are neighbours.

Every document's token counts are hashed and projected to a few dimensions; the position of that point on a Hilbert
curve is the document's sort key.  Documents are range-sorted by it and their token ids written one after the other
into sequences along the curve, a document being cut where a sequence is full.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logsift.llm.words import WHITE_SPACE, split_words, text_slices

#: Where byte-level BPE splits a text before it merges bytes.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
DIMENSIONS, BITS = 4, 8


@lru_cache(maxsize=2)
def _encoders(ranks_file: str) -> tuple[tiktoken.Encoding, Tokenizer]:
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    patient = Tokenizer.from_file(f"{os.path.splitext(ranks_file)[0]}.json")
    special = {token.content: i for i, token in patient.get_added_tokens_decoder().items()}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special), patient


def token_ids(text: str, ranks_file: str) -> np.ndarray:
    """The ids of a text of any length; both encoders give the same."""
    fast, patient = _encoders(ranks_file)
    try:
        return fast.encode_to_numpy(text, allowed_special="all")
    except ValueError:  # about a million white-space characters in a row exceed the stack of its regex
        return np.array(patient.encode(text, add_special_tokens=False).ids, np.uint32)


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """Positions along the Hilbert curve of integer points, one a row, with ``bits`` bits a coordinate.

    Adjacent positions are adjacent points.  The coordinates' bits are turned, level by level, into the orientation
    that the curve has there, then read as one Gray-coded number.
    """
    x = points.astype(np.int64).copy()
    n = x.shape[1]
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for i in range(n):
            on = (x[:, i] & bit) != 0
            swap = np.where(on, 0, (x[:, 0] ^ x[:, i]) & below)
            x[:, 0] ^= np.where(on, below, swap)
            x[:, i] ^= swap
    for i in range(1, n):
        x[:, i] ^= x[:, i - 1]
    flip = np.zeros(len(x), np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[:, n - 1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip[:, None]
    key = np.zeros(len(x), np.int64)
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[:, i] >> level & 1)
    return key


def curve_keys(texts: pa.Array) -> np.ndarray:
    """Hilbert keys of texts.

    A text's vector counts its words by hash.  Each hash also gives the word's direction in the few dimensions kept, so
    the mean direction of all words is that vector's random projection.
    """
    keys = []
    for a, b in text_slices(texts):
        words = split_words(texts.slice(a, b - a), WHITE_SPACE)
        sums = np.empty((b - a, DIMENSIONS))
        for i in range(DIMENSIONS):
            direction = (words.hashes >> np.uint64(16 * i) & np.uint64(0xFFFF)).astype(np.float64) / 0x7FFF - 1
            total = np.r_[0, np.cumsum(direction)]
            sums[:, i] = total[words.first[1:]] - total[words.first[:-1]]
        mean = sums / np.maximum(1, np.diff(words.first))[:, None]
        keys.append(hilbert_key(np.clip((np.tanh(4 * mean) + 1) / 2 * (1 << BITS), 0, (1 << BITS) - 1), BITS))
    return np.concatenate(keys) if keys else np.zeros(0, np.int64)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column("curve_key", pa.array(curve_keys(batch.column("text"))))


def _packed(ranks_file: str, end_id: int, length: int):
    """Fill sequences in row order.  What is left at the end goes to sequences whose lengths are powers of two."""
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        open_, filled = [], 0

        def table(rows):
            columns = list(zip(*rows, strict=True)) or [[]] * len(names)
            kinds = [pa.binary() if n == "ids" else pa.int64() for n in names]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = token_ids(text.as_py() or "", ranks_file)
                ids = np.append(ids, end_id).astype("<u4").tobytes()
                total, at = len(ids) // 4, 0
                while at < total:
                    take = min(length - filled, total - at)
                    open_.append((doc, at, take, ids[4 * at:4 * (at + take)], total))
                    at, filled = at + take, filled + take
                    if filled == length:
                        rows += _placed(open_, number)
                        number, open_, filled = number + 1, [], 0
                if len(rows) >= 2000:
                    yield table(rows)
                    rows = []
            yield table(rows)
        rows = []
        while filled:
            room = 1 << filled.bit_length() - 1
            filled -= room
            head = []
            while room:
                doc, at, size, ids, total = open_.pop(0)
                take = min(room, size)
                head.append((doc, at, take, ids[:4 * take], total))
                if take < size:
                    open_.insert(0, (doc, at + take, size - take, ids[4 * take:], total))
                room -= take
            rows += _placed(head, number)
            number += 1
        yield table(rows)
    return run


def _placed(pieces: list[tuple], number: int) -> list[tuple]:
    rows, offset = [], 0
    for doc, at, size, ids, total in pieces:
        rows.append((doc, at, size, ids, total, number, offset))
        offset += size
    return rows


def pack_along_curve(docs: DataFrame, ranks_file: str, end_id: int = 1, length: int = 2048) -> DataFrame:
    """Pieces of sequences of at most ``length`` tokens, packed from all rows of ``docs`` (``doc_id``, ``text``).

    A document is the byte-level BPE ids of its text (the string of a special token is that token's id), then
    ``end_id``; a null or empty text is ``end_id`` alone.  ``ranks_file`` lists the vocabulary, one base64 token and its rank a line;
    the tokenizer file of the same vocabulary lies beside it, under the same name with the ending ``.json``.
    A row of the result is one piece: ``start`` counts the document's ids before it, ``ids`` holds its ids as
    little-endian 32-bit numbers, ``doc_tokens`` is the document's length, ``offset`` the piece's place in sequence
    ``sequence_id``.  Every sequence is full, or as long as a power of two, so none needs padding.  Copies of one text
    sort next to each other by ``doc_id`` and may be split over tasks anywhere.
    """
    return (docs.select("doc_id", "text").mapInArrow(_keyed, "doc_id long, text string, curve_key long")
            .repartitionByRange("curve_key", "doc_id").sortWithinPartitions("curve_key", "doc_id")
            .mapInArrow(_packed(ranks_file, end_id, length),
                        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
                        "offset long"))


def with_checksum(pieces: DataFrame) -> DataFrame:
    """Replace the ids of packed pieces by their CRC-32."""
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
