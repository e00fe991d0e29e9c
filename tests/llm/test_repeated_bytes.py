"""Removed bytes equal those found by listing every 100-byte string."""

from __future__ import annotations

import hashlib
import random

from sparkmine.llm.repeated_bytes import LENGTH, remove_repeats


def brute_force(rows: list[tuple]) -> set[tuple]:
    seen, found = set(), set()
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - LENGTH + 1):
            part = data[i : i + LENGTH]
            if part in seen:
                gone[i : i + LENGTH] = b"\1" * LENGTH
            seen.add(part)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        found.add((doc_id, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return found


def test_equals_listing_every_string(spark):
    rng = random.Random(3)
    # Invented letters, not real text.
    letters = lambda n: "".join(rng.choices("abcdefgh é", k=n))
    passages = [letters(n) for n in (60, 99, 100, 101, 140, 170, 300, 900)]
    texts = [None, "", "a" * 99, "a" * 350, "ab" * 200, *passages]
    for _ in range(60):
        text = "".join(rng.choice([letters(rng.randrange(90)), p]) for p in rng.choices(passages, k=4))
        at = rng.randrange(len(text) + 1)
        texts += [text, text[:at] + "#" + text[at:]]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts, strict=True))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    result = remove_repeats(docs).drop("kept").collect()
    assert len(result) == len(rows)
    assert {tuple(r) for r in result} == brute_force(rows)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
