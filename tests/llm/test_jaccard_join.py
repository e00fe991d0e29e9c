"""Document groups equal those of comparing every pair."""

from __future__ import annotations

import random
import re

import pytest

from sparkmine.llm.jaccard_join import group_similar


def shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1)))


def brute_force(rows: list[tuple], width: int, percent: int) -> set[tuple]:
    sets = [shingles(text, width) for _, text in rows]
    group = list(range(len(rows)))
    find = lambda i: i if group[i] == i else find(group[i])
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group[find(i)] = find(j)
    least: dict[int, int] = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return {(doc_id, len(sets[i]), least[find(i)]) for i, (doc_id, _) in enumerate(rows)}


def made_up_rows(seed: int) -> list[tuple]:
    """Random word sequences, copies with a few words changed, and odd texts; all invented for the test."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    texts: list[str | None] = [None, "", " \t\n", "one", "One", "one two", "a b c d", "a b c d e", "a b c d", "é É", "É é"]
    for size in (5, 7, 12, 20, 33, 50, 80, 130, 300, 700):
        base = rng.choices(vocabulary, k=size)
        for edits in (0, 0, 1, 1, 2, 3, 5, 8, 13):
            copy = list(base)
            for _ in range(min(edits, size - 2)):
                at = rng.randrange(len(copy))
                copy[at : at + 1] = rng.choice([[], [rng.choice(vocabulary)], [copy[at], "new"]])
            texts.append(" ".join(copy))
    ids = rng.sample(range(1000), len(texts))
    return list(zip(ids, texts, strict=True))


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_groups_equal_comparing_every_pair(spark, width, percent):
    rows = made_up_rows(width)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, node string")
    assert {tuple(r) for r in group_similar(docs, width, percent).collect()} == brute_force(rows, width, percent)


def test_empty_table(spark):
    assert group_similar(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
