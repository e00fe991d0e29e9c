"""Packing tokenized documents into training sequences of equal length.

Attention over a document of n tokens costs a part that grows with n and a part that
grows with its square. Documents are taken in descending order and each goes to the
sequence of lowest cost so far that still has room, so that sequences end up nearly
full and about equally dear. A document that fits nowhere whole is cut to fill gaps.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from sparkmine.llm.arrow_text import text_slices

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint, padding bigint"
)
LINEAR_COST = 1.0
QUADRATIC_COST = 1 / 1024

# Split pattern of the byte-level BPE vocabulary: contractions, letters, digits, other marks, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CUT = re.compile(r"(?<=\S) (?=\S)")
_CUT_CHARS = 1 << 16
_encodings: dict[str, tiktoken.Encoding] = {}


def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE encoding of a ``tokenizer.json`` file whose ids follow the merge order."""
    if path not in _encodings:
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        # The file writes bytes as letters: printable Latin-1 stands for itself, the rest follows from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in printable}
        letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}
        _encodings[path] = tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    return _encodings[path]


def encode_text(encoding: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """Token ids of a whole text; a null text has none.

    Long texts are encoded in stretches that end before a single space between words,
    where no token crosses, so that working memory does not grow with the text.
    """
    parts, start, text = [], 0, text or ""
    while start < len(text):
        cut = _CUT.search(text, start + _CUT_CHARS)
        stop = cut.start() if cut else len(text)
        parts.append(np.array(encoding.encode(text[start:stop], allowed_special="all"), np.int32))
        start = stop
    return np.concatenate(parts) if parts else np.zeros(0, np.int32)


def assign_pieces(lengths: list[int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place documents of the given lengths into as few sequences as their sum allows.

    Returns (document, start, length, sequence, offset) pieces. Only documents that no
    sequence has room for are cut, and they fill the largest gaps first.
    """
    count = -(-sum(lengths) // capacity)
    room, cost = np.full(count, capacity), np.zeros(count)
    placed = []

    def put(doc: int, start: int, length: int, sequence: int) -> None:
        placed.append((doc, start, length, sequence, capacity - int(room[sequence])))
        room[sequence] -= length
        cost[sequence] += LINEAR_COST * length + QUADRATIC_COST * length * length

    for doc in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        start, left = 0, lengths[doc]
        while left:
            fits = room >= left
            target = int(np.where(fits, cost, np.inf).argmin()) if fits.any() else int(room.argmax())
            length = min(left, int(room[target]))
            put(doc, start, length, target)
            start, left = start + length, left - length
    return placed


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 0, block_tokens: int = 1 << 21
) -> DataFrame:
    """Tokenize ``doc_id``, ``text`` rows and pack them into sequences of ``capacity`` tokens.

    Every document is followed by ``end_id``, so a null or empty text is that id alone.
    Returns one row per piece: where it starts in its document, its length and checksum,
    its sequence and its offset there, and the padding at the end of that sequence.
    Stretches of ``capacity`` tokens fill a sequence of their own; what remains of each
    document is packed in blocks of about ``block_tokens`` within a task, so memory stays
    bounded, nothing is shuffled, and only the last sequence of a block can have padding.
    Repeated rows are packed once each.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        waiting: list[tuple[int | None, int, np.ndarray, int]] = []
        held, encoding = 0, load_encoding(tokenizer_path)

        def checksum(ids: np.ndarray) -> int:
            return zlib.crc32(ids.astype("<u4").tobytes())

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal sequence, waiting, held
            pieces = assign_pieces([len(x[2]) for x in waiting], capacity)
            used: dict[int, int] = {}
            for _, _, length, at, _ in pieces:
                used[at] = used.get(at, 0) + length
            rows = []
            for doc, start, length, at, offset in pieces:
                doc_id, before, ids, total = waiting[doc]
                rows.append((doc_id, before + start, length, checksum(ids[start : start + length]), total, sequence + at, offset, capacity - used[at]))
            sequence, waiting, held = sequence + len(used), [], 0
            yield _piece_batch(rows)

        for batch in text_slices(batches, max_bytes=4 << 20):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = np.append(encode_text(encoding, text), np.int32(end_id))
                full = len(ids) // capacity * capacity
                for start in range(0, full, capacity):
                    rows.append((doc_id, start, capacity, checksum(ids[start : start + capacity]), len(ids), sequence, 0, 0))
                    sequence += 1
                if full < len(ids):
                    waiting.append((doc_id, full, ids[full:].copy(), len(ids)))
                    held += len(ids) - full
                if held >= block_tokens:
                    yield from flush()
            yield _piece_batch(rows)
        if waiting:
            yield from flush()

    return docs.select("doc_id", "text").mapInArrow(pack, PIECE_SCHEMA)


def _piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)
