"""Small cases with known answers; all texts and pages are made up for the tests."""

from __future__ import annotations

import os
import tracemalloc
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from sparkmine.llm import curve_search, decontamination, language_id, language_model, license_scan, packing, warc
from sparkmine.llm.license_texts import LICENSE_TEXTS

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_packing_keeps_every_token_once(spark):
    from tokenizers import Tokenizer

    texts = [None, "", "a  b   c \n d", "word " * 3000, *[f"text {i} " * i for i in range(60)]]
    pieces = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), TOKENIZER).collect()
    reference = Tokenizer.from_file(TOKENIZER)
    for doc_id, text in enumerate(texts):
        ids = np.array([*reference.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for p in sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(ids[at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    sequences: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 1024


def test_archives_round_trip_over_small_ranges(spark, tmp_path):
    pages = [(i, f"http://x.test/{i}\n", p) for i, p in enumerate([b"", None, b"x" * 2000, b"x" * 2000, b"\x1f\x8b\x08 no member", os.urandom(5000), b"y" * 10])]
    records = warc.mark_revisits(spark.createDataFrame(pages, "key bigint, url string, payload binary"))
    files = warc.write_archives(records, str(tmp_path / "archive"))
    found = {int(r.record_key): r for r in warc.read_archives(spark, files, range_bytes=100).collect()}
    assert len(found) == len(pages)
    assert found[2].record_type == "revisit" and found[2].refers_to == "3" and found[2].payload_length == 2000
    assert all(bytes(found[i].payload) == (p or b"") for i, _, p in pages if i != 2)


def test_reordered_benchmark_passages_are_found(spark):
    words = [f"w{i}" for i in range(30)]
    items = spark.createDataFrame([(1, " ".join(words)), (2, "too short"), (3, None)], "item_id bigint, text string")
    texts = [" ".join(words), " ".join([*words[15:], "and", "then", *words[:15]]).upper(), " ".join(words[:15]), None, ""]
    found = decontamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), items).collect()
    assert {(r.doc_id, r.item_id, r.coverage, r.tiles) for r in found} == {(0, 1, 1.0, 1), (1, 1, 1.0, 2)}


def test_licence_in_another_spelling(spark):
    known = license_scan.known_licenses(spark)
    mit = known.where("license_id = 'MIT'").first().license_text
    texts = ["Copyright (c) 2020 Nobody\n\n" + mit.lower().replace("sublicense", "sub-licence"), "x\n# Released under the MIT licence!", None, "MIT"]
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), known).collect()
    assert {(r.doc_id, r.license_id, r.line) for r in found} == {(0, "MIT", None), (1, "MIT", 1)}


def test_every_common_licence_is_recognised(spark):
    ids = ["0BSD", "Apache-2.0", "Artistic-1.0-Perl", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC0-1.0", "GFDL-1.2", "GFDL-1.3", "GPL-1.0", "GPL-2.0", "GPL-3.0",
           "ISC", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-1.1", "MPL-2.0", "Unlicense", "Zlib"]
    filled = lambda text: text.replace("[yyyy] [name of copyright owner]", "2021 Nobody")
    texts = ["Copyright (c) 2021 Nobody\n\n" + filled(LICENSE_TEXTS[i]).upper().replace("\n", "\r\n") for i in ids]
    texts[ids.index("MIT")] = "The MIT License (MIT)\n\nCopyright (c) 2021 Nobody\n\n" + LICENSE_TEXTS["MIT"]
    notices = ["This program is licensed under the GNU Affero General Public License v3.0", "SPDX-License-Identifier: MPL-2.0", "Released under the BSD 3-clause licence"]
    docs = spark.createDataFrame(list(enumerate([*texts, "\n".join(notices)])), "doc_id bigint, text string")
    found = {(r.doc_id, r.license_id, r.line) for r in license_scan.scan_licenses(docs, license_scan.known_licenses(spark)).collect()}
    assert {f for f in found if f[2] is None} == {(n, i, None) for n, i in enumerate(ids)}
    assert {f for f in found if f[0] == len(ids)} == {(len(ids), i, n) for n, i in enumerate(["AGPL-3.0", "MPL-2.0", "BSD-3-Clause"])}


def test_file_headers_and_spdx_expressions(spark):
    header = '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file except in compliance with the License.'
    texts = [header, "// SPDX-License-Identifier: GPL-2.0-or-later", "/* SPDX-License-Identifier: Apache-2.0 OR MIT */", "SPDX-License-Identifier: Unheard-Of"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {(r.doc_id, r.license_id, r.line) for r in license_scan.scan_licenses(docs, license_scan.known_licenses(spark)).collect()}
    assert found == {(0, "Apache-2.0", 0), (1, "GPL-2.0", None), (2, "Apache-2.0", None), (2, "MIT", None)}


def test_languages_and_texts_without_any(spark):
    rows = [(1, "the house and the garden", "en"), (2, "das Haus und der Garten", "de"), (3, "the garden", None), (4, "12 !", "en"), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language_id.identify_language(docs, language_id.fit_profiles(docs)).collect()}
    assert found == {1: "en", 2: "de", 3: "en", 4: "und", 5: "und"}


def test_unigram_scores_and_normalised_classes(spark):
    docs = spark.createDataFrame([(1, "A b a"), (2, None), (3, "c a")], "doc_id bigint, text string")
    found = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") < 3).collect()}
    # Training tokens: a, b, a, end, end; three distinct.
    assert (found[3].n_tokens, found[3].n_known, found[3].train_tokens) == (3, 2, 5)
    assert np.isclose(found[3].base_score, np.log10([1 / 9, 3 / 9, 3 / 9]).sum())
    table = language_model.train_bilinear(np.arange(97 * 97 * 96) % 5, steps=5).reshape(-1, language_model.CLASSES)
    assert np.allclose((10**table).sum(axis=1), 1)


def test_neighbours_reach_the_promised_recall(spark):
    values = np.random.default_rng(1).normal(size=(1500, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16)]
    found = curve_search.search_neighbours(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id") % 20 == 0, k=10).collect()
    hits = 0
    for q in range(0, 1500, 20):
        scores = values @ values[q]
        scores[q] = -np.inf
        hits += len({*np.argsort(-scores)[:10].tolist()} & {r.vec_id for r in found if r.query_id == q})
    assert hits >= 0.9 * 10 * 75
