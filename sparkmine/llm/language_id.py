"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1. A run of three letters is bound
into one vector by multiplying its letters' vectors, each rotated by its place in the
run. A text's profile is the sum of the vectors of all its runs, and a language's
profile is the sum over sample texts of that language. A text gets the language whose
profile has the largest cosine with its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.arrow_text import text_slices

DIMENSIONS = 1024
UNKNOWN = "und"
_LETTER_ROWS = 1024
_PIECE = 1 << 19  # letters handled at once; longer texts are summed piece by piece
_tables: dict[str, np.ndarray] = {}


@dataclass(frozen=True)
class LanguageProfiles:
    """Language names in sorted order, one profile row each."""

    languages: list[str]
    vectors: np.ndarray


def _letter_table() -> tuple[np.ndarray, np.ndarray]:
    """Row of each code point in the letter vectors (0: not a letter), and the letter vectors."""
    if not _tables:
        points = np.arange(0x110000)
        rows = np.where(points < 768, points, 768 + points % 256)
        letters = np.fromiter((chr(p).isalpha() for p in range(0x110000)), bool, 0x110000)
        _tables["rows"] = np.where(letters, rows, 0).astype(np.int32)
        signs = np.random.default_rng(20).integers(0, 2, (_LETTER_ROWS, DIMENSIONS), dtype=np.int8)
        _tables["vectors"] = signs * np.int8(2) - np.int8(1)
    return _tables["rows"], _tables["vectors"]


def text_profiles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Profile of every text, and how many letter runs it has; texts without letters have none."""
    profiles = np.zeros((len(texts), DIMENSIONS), np.float32)
    runs = np.zeros(len(texts), np.int64)
    pieces: list[tuple[int, str]] = []
    held = 0
    for i, text in enumerate(texts):
        for at in range(0, len(text or ""), _PIECE):
            pieces.append((i, text[at : at + _PIECE]))
            held += len(pieces[-1][1])
            if held >= _PIECE:
                _add_pieces(pieces, profiles, runs)
                pieces, held = [], 0
    _add_pieces(pieces, profiles, runs)
    return profiles, runs


def _add_pieces(pieces: list[tuple[int, str]], profiles: np.ndarray, runs: np.ndarray) -> None:
    if not pieces:
        return
    rows, vectors = _letter_table()
    lowered = [f" {text.lower()} " for _, text in pieces]
    owner = np.repeat(np.arange(len(pieces)), [len(x) for x in lowered])
    letters = rows[np.frombuffer("".join(lowered).encode("utf-32-le", "replace"), np.uint32)]
    keep = np.ones(len(letters), bool)
    keep[1:] = (letters[1:] != 0) | (letters[:-1] != 0) | (owner[1:] != owner[:-1])
    letters, owner = letters[keep], owner[keep]
    used, small = np.unique(letters, return_inverse=True)
    n = len(used)
    whole = (owner[2:] == owner[:-2]) & (letters[1:-1] != 0)
    codes = ((small[:-2].astype(np.int64) * n + small[1:-1]) * n + small[2:])[whole]
    owner = owner[2:][whole]
    if not len(codes):
        return
    distinct, column = _distinct(codes, n**3)
    for start in range(0, len(distinct), 8192):
        part = distinct[start : start + 8192]
        inside = (column >= start) & (column < start + len(part))
        cells = owner[inside] * len(part) + column[inside] - start
        counts = np.bincount(cells, minlength=len(pieces) * len(part)).reshape(len(pieces), len(part)).astype(np.float32)
        first, middle, last = used[part // (n * n)], used[part // n % n], used[part % n]
        bound = vectors[first] * np.roll(vectors, 1, axis=1)[middle] * np.roll(vectors, 2, axis=1)[last]
        np.add.at(profiles, [i for i, _ in pieces], counts @ bound.astype(np.float32))
    np.add.at(runs, np.array([i for i, _ in pieces])[owner], 1)


def _distinct(codes: np.ndarray, bound: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct codes and each code's place among them; a lookup table serves small alphabets."""
    if bound > 1 << 24:
        return np.unique(codes, return_inverse=True)
    present = np.zeros(bound, bool)
    present[codes] = True
    distinct = np.flatnonzero(present)
    place = np.empty(bound, np.int32)
    place[distinct] = np.arange(len(distinct))
    return distinct, place[codes]


def fit_profiles(docs: DataFrame, language: str = "lang", sample_rows: int = 20_000) -> LanguageProfiles:
    """Learn a profile for each value of ``language`` from a bounded sample of labelled texts.

    About ``sample_rows`` rows, chosen by a hash of their text, are read when more are
    labelled. Rows with a null language or text teach nothing. Sums are whole numbers,
    so the result does not depend on how rows are dealt out.
    """
    labelled = docs.where(F.col(language).isNotNull() & F.col("text").isNotNull()).select(F.col(language).cast("string").alias("language"), "text")
    total = labelled.count()
    if total > sample_rows:
        share = int(sample_rows / total * (1 << 32))
        labelled = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 32)) < share)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in text_slices(batches):
            names = np.array(batch.column("language").to_pylist(), object)
            profiles, _ = text_profiles(batch.column("text").to_pylist())
            for name in set(names):
                found[name] = found.get(name, 0) + profiles[names == name].sum(axis=0, dtype=np.float64)
        for name, vector in found.items():
            yield pa.RecordBatch.from_pydict(
                {"language": [name] * DIMENSIONS, "place": np.arange(DIMENSIONS, dtype=np.int32), "value": np.rint(vector).astype(np.int64)}
            )

    parts = labelled.mapInArrow(sums, "language string, place int, value bigint")
    rows = parts.groupBy("language", "place").agg(F.sum("value").alias("value")).collect()
    languages = sorted({r["language"] for r in rows})
    vectors = np.zeros((len(languages), DIMENSIONS))
    at = {name: i for i, name in enumerate(languages)}
    for r in rows:
        vectors[at[r["language"]], r["place"]] = r["value"]
    return LanguageProfiles(languages, vectors)


def identify_language(docs: DataFrame, profiles: LanguageProfiles, keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to the ``keep`` columns of ``docs`` (``doc_id`` by default).

    ``score`` is the winning cosine, cut to 0..1. A null text, a text without any letter,
    and every text when no language was learned get ``und`` and 0. Equal cosines go to the
    language that comes first by name. Each row is answered by itself, repeated rows too.
    """
    keep = keep or ["doc_id"]
    norms = np.linalg.norm(profiles.vectors, axis=1)
    unit = (profiles.vectors / np.where(norms == 0, 1, norms)[:, None]).astype(np.float32)
    names = np.array([*profiles.languages, UNKNOWN], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "_text"):
            vectors, runs = text_profiles(batch.column("_text").to_pylist())
            best, score = np.full(len(runs), len(names) - 1), np.zeros(len(runs))
            if len(unit):
                length = np.linalg.norm(vectors, axis=1)
                cosine = vectors @ unit.T / np.where(length == 0, 1, length)[:, None]
                best = np.where(runs > 0, cosine.argmax(axis=1), best)
                score = np.where(runs > 0, cosine.max(axis=1), 0.0).clip(0, 1)
            arrays = [batch.column(i) for i in range(len(keep))]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(names[best], pa.string()), pa.array(score, pa.float64())], [*out_names])

    chosen = docs.select(*keep, F.col("text").cast("string").alias("_text"))
    kept_fields = chosen.schema.fields[:-1]
    out_names = [*keep, "lang_pred", "score"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept_fields)
    return chosen.mapInArrow(predict, f"{schema}, lang_pred string, score double")


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """True for rows whose id falls into ``fold`` of ``folds`` by the CRC-32 of its decimal text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))
