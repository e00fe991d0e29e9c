"""Finding stretches of words that repeat with a fixed period.

A square is a word sequence that occurs twice in a row. In the sorted suffixes of a text,
the two suffixes at which the halves of a square of period q start share exactly q words
if the square ends its stretch. So every place where neighbouring suffixes share q words
parts its interval of the suffix array in two, and the suffixes of the smaller part look up
whether the one q words before or after them lies in the other part. Each stretch is found
once at its last square; going back from there, while words q apart are equal, gives its start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.arrow_text import text_slices

_RUN = "struct<start: bigint, length: bigint, period: bigint>"


def suffix_order(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffix array, its inverse and the lengths of common prefixes of neighbours.

    ``symbols`` are integers from 0 on; each text in them ends with a symbol of its own and
    shares no symbol with another text. Suffixes are sorted by ever longer prefixes, of 1,
    2, 4, ... symbols; only those that still equal another one are sorted again.
    """
    size = len(symbols)
    order = np.argsort(symbols, kind="stable").astype(np.int32)
    keys, active = symbols[order].astype(np.int64), np.arange(size)
    rank, ranks, step = np.zeros(size, np.int32), [], 1
    while True:
        fresh = np.r_[True, keys[1:] != keys[:-1]]
        first = active[np.flatnonzero(fresh)]
        rank = rank.copy()
        rank[order[active]] = first[np.cumsum(fresh) - 1]
        ranks.append(rank)
        active = active[~(fresh & np.r_[fresh[1:], True])]
        if not len(active):
            break
        suffixes = order[active]
        keys = (rank[suffixes].astype(np.int64) << 32) | rank[suffixes + step]
        by_key = np.argsort(keys)
        order[active], keys, step = suffixes[by_key], keys[by_key], 2 * step

    shared, alive, alike = np.zeros(size, np.int32), np.arange(1, size), []
    for level in ranks:
        alive = alive[level[order[alive]] == level[order[alive - 1]]]
        alike.append(alive)
    for power in range(len(ranks) - 1, -1, -1):
        pairs = alike[power]
        same = ranks[power][order[pairs] + shared[pairs]] == ranks[power][order[pairs - 1] + shared[pairs]]
        shared[pairs[same]] += 1 << power
    return order, rank, shared


def _parts(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place of the suffix array, where the part left of it begins and the part right of it ends."""
    values = shared.tolist()
    left, right, open_places = [0] * len(values), [len(values)] * len(values), [0]
    for place in range(1, len(values)):
        value = values[place]
        while values[open_places[-1]] > value:
            right[open_places.pop()] = place
        left[place] = open_places[-1]
        open_places.append(place)
    return np.array(left), np.array(right)


def last_squares(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, period) of the squares that the next symbol does not carry on; ``symbols`` as in ``suffix_order``."""
    order, rank, shared = suffix_order(symbols)
    left, right = _parts(shared)
    place = np.flatnonzero(shared)
    left, right, period = left[place], right[place], shared[place].astype(np.int64)
    on_left = place - left <= right - place
    begin, size = np.where(on_left, left, place), np.where(on_left, place - left, right - place)
    other, other_end = np.where(on_left, place, left), np.where(on_left, right, place)
    starts, periods = [], []
    # Bounded blocks, because the smaller parts add up to more than the text.
    for block in np.split(np.arange(len(place)), np.flatnonzero(np.diff(np.cumsum(size) >> 20)) + 1):
        owner = np.repeat(block, size[block])
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(size[block]) - size[block], size[block])
        suffix = order[begin[owner] + inside].astype(np.int64)
        for shift in (period[owner], -period[owner]):
            partner = rank[np.clip(suffix + shift, 0, len(rank) - 1)]
            found = np.flatnonzero((partner >= other[owner]) & (partner < other_end[owner]) & (suffix + shift >= 0))
            starts.append(np.minimum(suffix[found], suffix[found] + shift[found]))
            periods.append(period[owner[found]])
    return np.concatenate(starts), np.concatenate(periods)


def _run_start(symbols: np.ndarray, start: int, period: int) -> int:
    """The first place from which on, up to ``start``, symbols ``period`` apart are equal."""
    width = 64
    while start:
        width = min(2 * width, start)
        differ = np.flatnonzero(symbols[start - width : start] != symbols[start - width + period : start + period])
        if len(differ):
            return start - width + int(differ[-1]) + 1
        start -= width
    return 0


def find_runs(symbols: np.ndarray, min_length: int) -> list[tuple[int, int, int]]:
    """(start, end, smallest period) of all runs of at least ``min_length`` symbols and two periods, by start and period."""
    starts, periods = last_squares(symbols)
    for back in range(1, min_length - 1):
        # Short squares must go back to a run of the least length; most don't.
        short = 2 * periods + back <= min_length
        at = np.maximum(starts - back, 0)
        keep = ~short | ((starts >= back) & (symbols[at] == symbols[at + periods]))
        starts, periods = starts[keep], periods[keep]
    ends, runs, last = starts + 2 * periods, [], (-1, 0)
    for i in np.lexsort((periods, ends)).tolist():
        start, period, end = int(starts[i]), int(periods[i]), int(ends[i])
        # A square inside a run that ends with it repeats a multiple of the run's period.
        if last[0] == end and start >= last[1]:
            continue
        last = (end, _run_start(symbols, start, period))
        runs.append((last[1], end, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words between ASCII white space; text i owns words[bounds[i]:bounds[i + 1]]."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat, offsets = lists.flatten(), lists.offsets.to_numpy()
    keep = pc.not_equal(flat, "")
    return flat.filter(keep), np.r_[0, np.cumsum(keep.to_numpy(zero_copy_only=False))][offsets - offsets[0]]


def _symbols(words: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """Codes of the words of all texts, each text with codes of its own and one more at its end."""
    codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    symbols = np.full(len(codes) + len(bounds) - 1, -1)
    symbols[np.arange(len(codes)) + text] = codes
    symbols += np.repeat(np.arange(len(bounds) - 1), np.diff(bounds) + 1) * (len(codes) + 1) + 1
    return symbols


def _collapse(batches: Iterator[pa.RecordBatch], min_length: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, max_bytes=1 << 20):
        words, bounds = _words(batch.column("text"))
        texts = np.arange(batch.num_rows)
        runs = find_runs(_symbols(words, bounds), min_length)
        start, end, period = np.array(runs, np.int64).reshape(-1, 3).T
        # Each text before a run adds the symbol at its end to the run's place.
        owner = np.searchsorted(bounds[1:] + texts, start, side="right") if len(runs) else start
        repeated = np.zeros(len(words) + 1, np.int64)
        np.add.at(repeated, start + period - owner, 1)
        np.add.at(repeated, end - owner, -1)
        keep = np.cumsum(repeated)[:-1] == 0
        kept_bounds = np.r_[0, np.cumsum(keep)][bounds]
        kept = pa.ListArray.from_arrays(pa.array(kept_bounds, pa.int32()), words.filter(pa.array(keep)))
        columns = [pa.array(c, pa.int64()) for c in (start - owner - bounds[owner], end - start, period)]
        run_bounds = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(np.diff(bounds), pa.int64()),
                pa.ListArray.from_arrays(run_bounds, pa.StructArray.from_arrays(columns, ["start", "length", "period"])),
                pc.binary_join(kept, " "),
            ],
            ["doc_id", "n_words", "runs", "collapsed"],
        )


def collapse_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """The periodic runs of every text of ``docs`` (doc_id, text), and the text with one period of each.

    A run is a stretch of words, cut at ASCII white space, in which words one smallest period
    apart are equal; it has at least ``min_length`` words and two periods, and no neighbouring
    word carries it on. Returns doc_id, n_words, runs (start, length and period in words, by
    start and period) and collapsed: the words that no run repeats, joined by single spaces.
    Null and empty texts have no words. Rows that repeat are answered one by one, and other
    columns are ignored. A text is sorted whole within its task, at up to 200 bytes a word.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = f"doc_id bigint, n_words bigint, runs array<{_RUN}>, collapsed string"
    return texts.mapInArrow(lambda batches: _collapse(batches, min_length), schema)
