"""Removing every byte string of a given length that occurs earlier in the corpus.

Sorting the suffixes of all texts would find repeats, but the suffixes of a large corpus
outgrow it many times. So only a cover of the positions is sorted, chosen by content: in
every window of ``LENGTH`` bytes, the 32 bytes of smallest hash are its anchor. Equal
windows have equal anchors at equal places, so they meet when anchors are brought
together. An anchor's windows form one segment; equal segments are settled at once, and
only where different segments share an anchor are their single windows sorted and compared
with their neighbours.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.llm.arrow_text import mix, text_slices
from sparkmine.session import new_output_dir

LENGTH = 100
_ANCHOR = 32
_PIECE = 8 << 20
_PLACE = np.uint64((1 << 24) - 1)
_BYTES = np.random.default_rng(5).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS = [np.uint64(x | 1) for x in np.random.default_rng(6).integers(0, 1 << 63, 8).tolist()]


def _string_hashes(data: np.ndarray) -> dict[int, np.ndarray]:
    """Hashes of all strings of 4, 32 and 64 bytes, by doubling."""
    found, size = {1: _BYTES[data]}, 1
    while size < 64:
        half = found[size]
        found[2 * size] = half[: max(0, len(half) - size)] * _FACTORS[size.bit_length()] + half[size:]
        size *= 2
    return {n: found[n] for n in (4, 32, 64)}


def _window_hashes(hashes: dict[int, np.ndarray], at: np.ndarray) -> np.ndarray:
    """Hashes of the ``LENGTH`` bytes from each of the given places on."""
    return mix((hashes[64][at] * _FACTORS[0] + hashes[32][at + 64]) * _FACTORS[1] + hashes[4][at + 96])


def _segments(pieces: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    """Anchor segments of (doc_id, start of the piece, bytes) pieces."""
    data = np.frombuffer(b"".join(p[2] for p in pieces), np.uint8)
    sizes = np.array([len(p[2]) for p in pieces])
    ends = np.cumsum(sizes)
    hashes = _string_hashes(data)
    grams = mix(hashes[_ANCHOR])
    least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    for step in (1, 2, 4, 8, 16, 32, LENGTH - _ANCHOR + 1 - 64):
        least = np.minimum(least[:-step], least[step:])
    anchor = (least & _PLACE).astype(np.int64)
    piece = np.repeat(np.arange(len(pieces)), sizes)
    whole = piece[: len(anchor)] == piece[LENGTH - 1 :]
    fresh = np.r_[True, (anchor[1:] != anchor[:-1]) | (piece[1 : len(anchor)] != piece[: len(anchor) - 1]) | (whole[1:] != whole[:-1])]
    first = np.flatnonzero(fresh)
    last = np.r_[first[1:], len(anchor)] - 1
    first, last = first[whole[first]], last[whole[first]]
    at, more = anchor[first], last - first
    content = _window_hashes(hashes, first) * _FACTORS[2] + _window_hashes(hashes, last)
    shape = ((at - first) * LENGTH + more).astype(np.uint64)
    owner = piece[first]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(grams[at].view(np.int64)), pa.array(mix(content + mix(shape)).view(np.int64)),
            pa.array(np.array([p[0] for p in pieces])[owner]),
            pa.array(first - (ends - sizes)[owner] + np.array([p[1] for p in pieces])[owner]),
            pa.array((at - first).astype(np.int32)), pa.array(more.astype(np.int32)),
        ],
        ["anchor", "segment", "doc_id", "start", "before", "more"],
    )


def _find_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "bytes", _PIECE):
        pieces, held = [], 0
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("bytes").to_pylist(), strict=True):
            for start in range(0, max(0, len(text) - LENGTH + 1), _PIECE - LENGTH + 1):
                part = text[start : start + _PIECE]
                if held + len(part) > _PIECE and pieces:
                    yield _segments(pieces)
                    pieces, held = [], 0
                pieces.append((doc_id, start, part))
                held += len(part)
        if pieces:
            yield _segments(pieces)


def _cut_contested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "bytes"):
        rows = []
        for doc_id, text, wanted in zip(*[batch.column(c).to_pylist() for c in ("doc_id", "bytes", "wanted")], strict=True):
            rows += [(s["anchor"], doc_id, s["start"], s["before"], text[s["start"] : s["start"] + s["more"] + LENGTH]) for s in wanted]
        columns = list(zip(*rows, strict=True)) or [()] * 5
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["anchor", "doc_id", "start", "before", "content"])


def _compare_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of the windows that equal an earlier one; rows come sorted by anchor, then place."""
    open_anchor, seen = None, np.zeros(0, np.uint64)
    for batch in text_slices(batches, "content", 4 << 20):
        anchors, doc_ids, starts, before = (batch.column(i).to_numpy() for i in range(4))
        contents = batch.column("content").to_pylist()
        sizes = np.array([len(c) for c in contents])
        windows = sizes - LENGTH + 1
        row = np.repeat(np.arange(len(sizes)), windows)
        inside = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        data = np.frombuffer(b"".join(contents), np.uint8)
        keys = _window_hashes(_string_hashes(data), (np.cumsum(sizes) - sizes)[row] + inside)
        keys = mix(keys + mix(anchors[row].view(np.uint64) ^ (before[row] - inside).astype(np.uint64)))
        order = np.argsort(keys, kind="stable")
        repeated = np.zeros(len(keys), bool)
        repeated[order[1:]] = keys[order[1:]] == keys[order[:-1]]
        if open_anchor == anchors[0]:
            repeated |= np.isin(keys, seen)
        if open_anchor != anchors[-1]:
            seen = np.zeros(0, np.uint64)
        open_anchor = anchors[-1]
        seen = np.union1d(seen, keys[anchors[row] == open_anchor])
        edge = np.r_[True, row[1:] != row[:-1]]
        begins = np.flatnonzero(repeated & (edge | ~np.r_[False, repeated[:-1]]))
        ends = np.flatnonzero(repeated & (np.r_[edge[1:], True] | ~np.r_[repeated[1:], False]))
        place = starts[row]
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc_ids[row[begins]]), pa.array(place[begins] + inside[begins]), pa.array(place[ends] + inside[ends] + LENGTH)], ["doc_id", "start", "end"]
        )


def _cut_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "bytes"):
        rows = []
        for doc_id, text, spans in zip(*[batch.column(c).to_pylist() for c in ("doc_id", "bytes", "spans")], strict=True):
            merged: list[list[int]] = []
            for span in sorted((s["start"], s["end"]) for s in spans or []):
                if merged and span[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], span[1])
                else:
                    merged.append([*span])
            edges = [0, *[x for span in merged for x in span], len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            rows.append((doc_id, len(text), len(text) - len(kept), len(merged), hashlib.sha256(kept).hexdigest(), kept))
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut from every text of ``docs`` (doc_id, text) the bytes under a repeated ``LENGTH``-byte string.

    A string is repeated if it also starts earlier: in a smaller doc_id or further ahead in
    the same document. Strings are judged on the input and never cross documents. Returns
    doc_id, n_bytes, n_removed, n_spans (runs of removed bytes), kept_sha256 and kept, the
    remaining bytes. A null text counts as empty. Rows that repeat a doc_id and its text
    are one document to the search and are answered alike.
    """
    spark, folder = docs.sparkSession, new_output_dir(docs.sparkSession, "repeated_bytes")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text").cast("string").cast("binary"), F.lit(b"")).alias("bytes"))
    schema = "anchor bigint, segment bigint, doc_id bigint, start bigint, before int, more int"
    same, equal = Window.partitionBy("anchor"), Window.partitionBy("anchor", "segment")
    place = F.struct("doc_id", "start")
    met = texts.mapInArrow(_find_segments, schema).withColumn("times", F.count("*").over(same)).where("times > 1").drop("times")
    met = met.withColumn("repeated", place > F.min(place).over(equal)).withColumn("contested", F.min("segment").over(same) < F.max("segment").over(same))
    met.where("repeated or contested").drop("segment").write.parquet(f"{folder}/segments")
    met = spark.read.parquet(f"{folder}/segments")

    wanted = met.where("not repeated").groupBy("doc_id").agg(F.collect_set(F.struct("anchor", "start", "before", "more")).alias("wanted"))
    contested = texts.join(wanted, "doc_id").mapInArrow(_cut_contested, "anchor bigint, doc_id bigint, start bigint, before int, content binary")
    contested = contested.distinct().repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start")
    spans = contested.mapInArrow(_compare_windows, "doc_id bigint, start bigint, end bigint")
    spans = spans.union(met.where("repeated").select("doc_id", "start", F.expr(f"start + more + {LENGTH}").alias("end")))
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    cut = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
    return texts.join(spans, "doc_id", "left").mapInArrow(_cut_spans, cut)
