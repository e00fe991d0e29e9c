"""Order fingerprints on texts made up for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from sparkmine.llm.order_fingerprint import PARTS, TUPLE, WIDTH, fingerprint, likeness, numbered_kmers, text_parts


def near(spark, pairs):
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "id int, one string, other string")
    prints = rows.select("id", fingerprint(F.col("one")).alias("one"), fingerprint(F.col("other")).alias("other"))
    found = prints.select("id", likeness(F.col("one"), F.col("other")).alias("near"))
    return [r.near for r in found.orderBy("id").collect()]


def test_likeness_follows_edits_and_order(spark):
    rng = np.random.default_rng(5)
    words = ["".join(chr(c) for c in rng.integers(97, 123, 7)) for _ in range(400)]
    text = " ".join(words)
    tenth, half = " ".join([*words[:360], *words[:40]]), " ".join([*words[:200], *words[:200][::-1]])
    moved = " ".join(np.concatenate(np.array(words).reshape(80, 5)[::-1]))
    same, little, much, shuffled, other = near(spark, [(text, text), (text, tenth), (text, half), (text, moved), (text, text[::-1])])
    # The moved passages keep almost every k-mer, so without order the likeness would be near one.
    assert same == 1 and other == 0
    assert 0.5 < little < 1 and much < little
    assert shuffled < 0.7


def test_odd_texts(spark):
    pairs = [(None, ""), (None, "a"), ("a", "a"), ("a", "b"), ("naïve \U0001f600", "naïve \U0001f600"), ("x" * 9000, "x" * 9000), ("x" * 9000, "x" * 20)]
    found = near(spark, pairs)
    assert found[:6] == [1, 0, 1, 0, 1, 1]
    # Equal k-mers are told apart by their number, so length counts.
    assert found[6] < 0.2


def test_parts_come_from_the_least_kmers_in_text_order():
    """Long texts are read in blocks; the result equals a choice among all k-mers at once."""
    from sparkmine.llm import order_fingerprint as module
    from sparkmine.llm.arrow_text import mix

    text = "".join(chr(c) for c in np.random.default_rng(6).integers(97, 101, 20_000))
    numbered = numbered_kmers(text)
    seen: dict[str, int] = {}
    by_name: dict[tuple[str, int], int] = {}
    for i in range(len(text) - WIDTH + 1):
        name = text[i : i + WIDTH]
        by_name[name, seen.get(name, 0)] = int(numbered[i])
        seen[name] = seen.get(name, 0) + 1
    assert len(set(by_name.values())) == len(text) - WIDTH + 1
    hashed = (numbered >> np.uint64(32)).astype(np.uint32) * module._FACTORS
    least = np.sort(np.argsort(hashed, axis=1, kind="stable")[:, :TUPLE], axis=1)
    parts = np.zeros(PARTS, np.uint64)
    for place in least.T:
        parts = mix(parts + numbered[place])
    assert (parts == text_parts(text)).all()
