"""Document fingerprints that follow the order of a text, not only its vocabulary.

A text is the set of its k-mers, runs of ``WIDTH`` characters, each numbered by how often it
came before. Every one of ``PARTS`` hash functions picks the ``TUPLE`` k-mers it makes least;
these are put back in text order and hashed together to one part of the fingerprint. So two
texts share a part if they have the same least k-mers in the same order, and the share of
equal parts falls with their edit distance, also where passages only change places.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sparkmine.llm.arrow_text import mix, shingle_hashes

WIDTH = 6
TUPLE = 2
PARTS = 64
_DIGITS = 4
_BLOCK = 4096
_FACTORS = np.random.default_rng(11).integers(0, 1 << 32, (PARTS, 1), np.uint32) | np.uint32(1)


def numbered_kmers(text: str) -> np.ndarray:
    """Hashes of the k-mers of a text in its order, each with its number of occurrence.

    A text shorter than a k-mer is one itself.
    """
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    kmers = shingle_hashes(points, min(WIDTH, len(points)))
    bits = np.uint64(len(kmers).bit_length())
    # The place in the lowest bits keeps equal k-mers in text order.
    ordered = np.sort((kmers >> bits << bits) | np.arange(len(kmers), dtype=np.uint64))
    places = (ordered & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    fresh = np.r_[True, np.diff(ordered >> bits) != 0]
    number = np.arange(len(kmers)) - np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
    numbered = np.empty_like(kmers)
    numbered[places] = mix(kmers[places] + mix(number.astype(np.uint64)))
    return numbered


def text_parts(text: str) -> np.ndarray:
    """The fingerprint of a text that is not empty, as ``PARTS`` numbers."""
    numbered = numbered_kmers(text)
    short = (numbered >> np.uint64(32)).astype(np.uint32)
    rows = np.arange(PARTS)
    values, places = np.zeros((PARTS, 0), np.uint32), np.zeros((PARTS, 0), np.int64)
    for start in range(0, len(short), _BLOCK):
        hashed = short[start : start + _BLOCK] * _FACTORS
        for _ in range(min(TUPLE, hashed.shape[1])):
            least = hashed.argmin(axis=1)
            values, places = np.c_[values, hashed[rows, least]], np.c_[places, least + start]
            hashed[rows, least] = np.iinfo(np.uint32).max
        best = np.argsort(values, axis=1, kind="stable")[:, :TUPLE]
        values, places = np.take_along_axis(values, best, 1), np.take_along_axis(places, best, 1)
    parts = np.zeros(PARTS, np.uint64)
    for place in np.sort(places, axis=1).T:
        parts = mix(parts + numbered[place])
    return parts


@F.arrow_udf(StringType())
def _fingerprint(texts: pa.Array) -> pa.Array:
    found = [text_parts(t.as_py()).astype(">u2").tobytes().hex() if len(t.as_py()) else "" for t in texts]
    return pa.array(found, pa.string())


def fingerprint(text: Column) -> Column:
    """The fingerprint of each whole text: four hexadecimal digits for each part.

    Equal texts have equal fingerprints. That of a null or empty text is the empty string.
    """
    return _fingerprint(F.coalesce(text.cast("string"), F.lit("")))


def likeness(one: Column, other: Column) -> Column:
    """The share of equal parts of two columns of fingerprints, from 0 to 1; an empty text is like empty texts only."""
    part = lambda which, i: F.substring(which, i * _DIGITS + 1, F.lit(_DIGITS))
    equal = F.size(F.filter(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda i: part(one, i) == part(other, i))) / PARTS
    return F.when((one == "") | (other == ""), (one == other).cast("double")).otherwise(equal)
