"""Token links against a comparison of every token with every other; all texts are made up for the tests."""

from __future__ import annotations

import os
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sparkmine.llm.token_alignment import align_texts, measure_documents

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def spans(tokens):
    """(id, start, end) of (id, bytes) tokens."""
    found, at = [], 0
    for token, data in tokens:
        found.append((token, at, at + len(data)))
        at += len(data)
    return found


def aligned(text):
    """(a ids, b ids, groups as text, links) by looking at all pairs of tokens."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    tokenizer, model = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    tokenizer.encode_special_tokens = True
    found = tokenizer.encode(f" {text}", add_special_tokens=False)
    a = [(i, bytes(letters[c] for c in token)) for i, token in zip(found.ids, found.tokens, strict=True)]
    b = [(i, model.id_to_piece(i)) for i in model.encode(text)]
    b = [(i, bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()) for i, piece in b]
    if not text or any(b"".join(data for _, data in side) != f" {text}".encode() for side in (a, b)):
        return [], [], "", []
    a, b = spans(a), spans(b)
    links = [(i, j) for i, start, end in a for j, other_start, other_end in b if start < other_end and other_start < end]
    groups, last = [], 0
    for cut in sorted({end for _, _, end in a} & {end for _, _, end in b}):
        groups.append("|".join(",".join(str(i) for i, _, end in side if last < end <= cut) for side in (a, b)))
        last = cut
    return a, b, ";".join(groups), links


def test_links_and_counts_equal_a_direct_comparison(spark):
    texts = [
        None, "", " ", "  two  spaces \n\n and\tlines\r\n", "Unbelievably, tokenizers disagree!", "naïve 日本語 \U0001f600", "a▁b",
        "<|endoftext|> <s> <0x41> is text", "x" * 700, "\x00\x1c\x85", *["the same text again"] * 40, "the text again, the same",
    ]
    rows = [(i, text, "extra") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, copies string")
    expected = [aligned(text or "") for text in texts]
    counts = Counter(pair for *_, links in expected for pair in set(links))
    most = Counter()
    for (a, _), documents in counts.items():
        most[a] = max(most[a], documents)
    for block_pairs in (1 << 18, 50):
        found = {r.doc_id: r for r in measure_documents(docs, align_texts(docs, BYTES, PIECES), block_pairs).collect()}
        assert len(found) == len(texts)
        for i, (a, b, groups, links) in enumerate(expected):
            r = found[i]
            assert (r.n_a, r.n_b, r.groups, r.n_links) == (len(a), len(b), groups, len(links))
            assert r.n_groups == (groups.count(";") + 1 if groups else 0)
            assert (r.n_best, r.count_sum) == (sum(counts[x] == most[x[0]] for x in links), sum(counts[x] for x in links))
    # A text with the mark that pieces use for a space comes out changed.
    assert found[6].n_a == 0 < found[7].n_a


def test_repeated_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "one text"), (1, "one text"), (2, "another")], "doc_id bigint, text string")
    found = measure_documents(docs, align_texts(docs, BYTES, PIECES)).collect()
    assert sorted(r.doc_id for r in found) == [1, 1, 2]
    none = docs.limit(0)
    assert measure_documents(none, align_texts(none, BYTES, PIECES)).count() == 0
