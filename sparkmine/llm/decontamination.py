"""Finding benchmark items inside documents by greedy string tiling.

Rolling Karp-Rabin hashes of a few words find where a document and an item agree. The
longest common run of words is marked first, then the next longest that overlaps no mark,
and so on. The share of an item's words under marks tells whether the document gives it
away, in whatever order its passages stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.arrow_text import shingle_hashes, split_words, text_slices, word_hashes


def plain_words(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased runs of letters and digits of every text, and the texts' bounds."""
    words, bounds = split_words(pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(text, "")), r"[^\p{L}\p{N}]+", " "))
    return word_hashes(words), bounds


def tile(item_places: np.ndarray, text_places: np.ndarray, width: int) -> list[tuple[int, int, int]]:
    """Greedy tiling from the places where ``width`` words agree; (item place, text place, length) by length.

    Equal lengths are settled by the earlier place in the item, then in the text.
    """
    tiles = []
    order = np.lexsort((item_places, text_places - item_places))
    a, b = item_places[order], text_places[order]
    while len(a):
        fresh = np.flatnonzero(np.r_[True, (np.diff(a) != 1) | (np.diff(b) != 1)])
        lengths = np.diff(np.r_[fresh, len(a)]) + width - 1
        first = np.lexsort((b[fresh], a[fresh], -lengths))[0]
        i, j, length = int(a[fresh[first]]), int(b[fresh[first]]), int(lengths[first])
        tiles.append((i, j, length))
        free = ((a + width <= i) | (a >= i + length)) & ((b + width <= j) | (b >= j + length))
        a, b = a[free], b[free]
    return tiles


def find_leaks(docs: DataFrame, items: DataFrame, coverage: float = 0.8, width: int = 5, item_rows: int = 50_000) -> DataFrame:
    """(doc_id, item_id, coverage, tiles, longest) of every document that covers an item.

    ``docs`` has doc_id and text, ``items`` item_id and text. An item counts as covered from
    the share ``coverage`` of its words on. Items of fewer than ``width`` words are too short
    to tell and never count; null texts have no words. Items are sent to the tasks in blocks
    of about ``item_rows``, each held against all documents, so any number of items works.
    Repeated rows are answered once each.
    """
    spark = docs.sparkSession
    blocks = max(1, -(-items.count() // item_rows))
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select(F.col("item_id").cast("bigint").alias("item_id"), "text")
        leaks = _leaks_of(docs, spark, part.toArrow(), coverage, width)
        found = leaks if found is None else found.union(leaks)
    return found


def _leaks_of(docs: DataFrame, spark, items: pa.Table, coverage: float, width: int) -> DataFrame:
    hashes, bounds = plain_words(items["text"].combine_chunks())
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    seeds = shingle_hashes(hashes, width)
    whole = np.flatnonzero(owner[: len(seeds)] == owner[width - 1 :]) if len(seeds) else np.zeros(0, np.int64)
    whole = whole[np.argsort(seeds[whole], kind="stable")]
    shared = spark.sparkContext.broadcast((seeds[whole], owner[whole], whole - bounds[owner[whole]], np.diff(bounds), items["item_id"].to_pylist()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, item_of, item_place, sizes, item_ids = shared.value
        for batch in text_slices(batches, max_bytes=4 << 20):
            hashes, bounds = plain_words(batch.column("text"))
            grams = shingle_hashes(hashes, width)
            first = np.searchsorted(keys, grams)
            hit = np.flatnonzero(keys[np.minimum(first, len(keys) - 1)] == grams) if len(keys) else np.zeros(0, np.int64)
            doc = np.searchsorted(bounds, hit, side="right") - 1
            inside = hit + width <= bounds[doc + 1]
            hit, doc = hit[inside], doc[inside]
            first, times = first[hit], np.searchsorted(keys, grams[hit], side="right") - first[hit]
            seed = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
            doc, place, item = np.repeat(doc, times), np.repeat(hit - bounds[doc], times), item_of[seed]
            order = np.lexsort((item, doc))
            doc, place, item, start = doc[order], place[order], item[order], item_place[seed][order]
            edges = np.flatnonzero(np.r_[True, (np.diff(doc) != 0) | (np.diff(item) != 0), True]) if len(doc) else []
            rows = []
            for low, high in zip(edges[:-1], edges[1:], strict=True):
                size = int(sizes[item[low]])
                # Tiles can't cover more words than the seeds touch, so most chance meetings end here.
                if len(np.unique(start[low:high])) * width < coverage * size:
                    continue
                tiles = tile(start[low:high], place[low:high], width)
                share = sum(t[2] for t in tiles) / size
                if share >= coverage:
                    rows.append((batch.column("doc_id")[int(doc[low])].as_py(), item_ids[item[low]], share, len(tiles), tiles[0][2]))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES, strict=True)], _NAMES)

    chosen = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return chosen.mapInArrow(search, "doc_id bigint, item_id bigint, coverage double, tiles int, longest int")


_NAMES = ["doc_id", "item_id", "coverage", "tiles", "longest"]
_TYPES = [pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int32()]
