"""Periodic runs against a search of every period at every place; all texts are made up for the tests."""

from __future__ import annotations

import numpy as np

from sparkmine.llm.periodic_runs import collapse_runs


def every_run(words, min_length):
    """(start, length, period) of all runs, by trying each period."""
    found = set()
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            stretch = words[start : start + length]
            smaller = any(stretch[p:] == stretch[:-p] for p in range(1, period))
            if end > start and length >= max(min_length, 2 * period) and not smaller:
                found.add((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words, runs):
    repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in repeated)


def test_runs_equal_those_of_every_period(spark):
    rng = np.random.default_rng(4)
    texts = [[str(x) for x in rng.integers(0, rng.integers(1, 4), rng.integers(0, 50))] for _ in range(400)]
    # A long text of one word, Fibonacci words with many runs, and a cube of a square.
    texts += [["no"] * 3000, ["a", "b"] * 9 + ["a", "c"] + ["a", "b"] * 9, ["x", "x", "y"] * 4 + ["x", "x", "z"]]
    last, word = ["b"], ["a"]
    while len(word) < 200:
        last, word = word, word + last
    texts.append(word)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    for min_length in (1, 12):
        found = {r.doc_id: r for r in collapse_runs(docs, min_length).collect()}
        for i, words in enumerate(texts):
            runs = every_run(words, min_length) if len(words) < 3000 else [(0, 3000, 1)]
            assert [tuple(r) for r in found[i].runs] == runs
            assert (found[i].n_words, found[i].collapsed) == (len(words), collapsed(words, runs))


def test_odd_rows(spark):
    line = "\tagain and again\n" * 8
    rows = [(1, None, 0), (2, "", 0), (3, " \n ", 0), (4, line, 1), (4, line, 2), (5, "Again again " * 6, 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs int")
    found = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs).orderBy("doc_id").collect()]
    # Only ASCII white space parts words, and case counts.
    again = (4, 16, [(0, 16, 2)], "again and again")
    assert found == [(1, 0, [], ""), (2, 0, [], ""), (3, 0, [], ""), again, again, (5, 12, [(0, 12, 2)], "Again again")]
    assert collapse_runs(docs.limit(0)).count() == 0
