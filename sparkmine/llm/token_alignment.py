"""How the tokens of one tokenizer correspond to those of another over a whole corpus.

Both tokenizers cut the same bytes, so a token of one is linked with each token of the other
that shares bytes with it. Copies of a text have equal links. Therefore texts are shuffled
whole, each different one is tokenized and aligned once, its links count as often as it
occurs, and what is found goes back to all documents that hold it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sparkmine.llm.arrow_text import text_slices
from sparkmine.llm.packing import load_encoding
from sparkmine.session import new_output_dir

_COLUMNS = {
    "text_id": "binary", "copies": "bigint", "n_a": "bigint", "n_b": "bigint", "n_groups": "bigint", "n_links": "bigint",
    "groups": "string", "links": "array<struct<pair: bigint, times: int>>",
}
_aligners: dict[tuple[str, str], _Aligner] = {}


class _Aligner:
    """A byte-level tokenizer (a) and a SentencePiece model with byte fallback (b), loaded once per process."""

    def __init__(self, bytes_path: str, pieces_path: str):
        self.encoding = load_encoding(bytes_path)
        self.pieces = SentencePieceProcessor(model_file=pieces_path)
        size_a, size_b = self.encoding.n_vocab, self.pieces.vocab_size()
        self.bytes_a = pa.array([self.encoding.decode_single_token_bytes(i) for i in range(size_a)], pa.binary())
        names = [self.pieces.id_to_piece(i) for i in range(size_b)]
        # The byte pieces are called <0x00> to <0xFF>, and a space is written as U+2581.
        self.bytes_b = pa.array(
            [bytes([int(n[3:5], 16)]) if self.pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)], pa.binary()
        )
        self.marked = pa.array([f"{i}{mark}" for size, marks in ((size_a, ",|"), (size_b, ",;")) for mark in marks for i in range(size)])
        self.size_a, self.size_b = size_a, size_b

    def align_all(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, str, np.ndarray, np.ndarray]]:
        """``align`` every text; one tokenizer runs after the other, as each fills the processor's caches."""
        a = [self.encoding.encode_to_numpy(f" {text}", disallowed_special=()) for text in texts]
        return map(self.align, texts, a, self.pieces.encode(texts, num_threads=1))

    def align(self, text: str, a: np.ndarray, b: list[int]) -> tuple[int, int, int, int, str, np.ndarray, np.ndarray]:
        """Numbers of a and b tokens, groups and links, the groups as text, and the different links with their times."""
        nothing = (0, 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64))
        if not text:
            return nothing
        expected = f" {text}".encode()
        a, b = a.astype(np.int64), np.array(b, np.int64)
        data_a, ends_a = _joined(self.bytes_a, a)
        data_b, ends_b = _joined(self.bytes_b, b)
        if data_a != expected or data_b != expected:
            return nothing
        # Each stretch between neighbouring ends, of either kind, is what one a and one b token share.
        kinds = np.zeros(len(expected) + 1, np.int8)
        kinds[ends_a] = 1
        kinds[ends_b] += 2
        kinds = kinds[kinds > 0]
        ends_a, ends_b, cut = (kinds & 1) > 0, kinds > 1, kinds == 3
        pairs = (a[np.cumsum(ends_a) - ends_a] << 32) | b[np.cumsum(ends_b) - ends_b]
        pairs, times = np.unique(pairs, return_counts=True)
        return len(a), len(b), int(cut.sum()), len(kinds), self._groups(a, b, ends_a, ends_b, cut), pairs, times

    def _groups(self, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray, cut: np.ndarray) -> str:
        """``a1,a2|b1;a3|b2,b3``: the ids of each group; the masks tell what ends with each stretch."""
        group = np.cumsum(cut) - cut
        until_a, until_b = np.cumsum(ends_a)[cut], np.cumsum(ends_b)[cut]
        ids = np.empty(len(a) + len(b), np.int64)
        # An a token comes after the b tokens of earlier groups, a b token also after the a tokens of its own.
        ids[np.arange(len(a)) + np.r_[0, until_b][group[ends_a]]] = a + self.size_a * cut[ends_a]
        ids[np.arange(len(b)) + until_a[group[ends_b]]] = b + self.size_b * cut[ends_b] + 2 * self.size_a
        return _joined(self.marked, ids)[0][:-1].decode()


def _joined(values: pa.Array, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The values of the given ids joined, and the place where each ends."""
    taken = values.take(pa.array(ids))
    _, offsets, data = taken.buffers()
    ends = np.frombuffer(offsets, np.int32, len(ids) + 1)[1:].astype(np.int64)
    return data.to_pybytes()[: ends[-1]], ends


def _align_batches(batches: Iterator[pa.RecordBatch], bytes_path: str, pieces_path: str) -> Iterator[pa.RecordBatch]:
    key = (bytes_path, pieces_path)
    aligner = _aligners[key] = _aligners.get(key) or _Aligner(*key)
    for batch in text_slices(batches, max_bytes=2 << 20):
        *numbers, groups, pairs, times = zip(*aligner.align_all(batch.column("text").to_pylist()), strict=True)
        offsets = np.r_[0, np.cumsum([len(p) for p in pairs])].astype(np.int32)
        links = pa.StructArray.from_arrays([pa.array(np.concatenate(pairs)), pa.array(np.concatenate(times).astype(np.int32))], ["pair", "times"])
        columns = [*[pa.array(n, pa.int64()) for n in numbers], pa.array(groups, pa.string()), pa.ListArray.from_arrays(offsets, links)]
        yield pa.RecordBatch.from_arrays([batch.column("text_id"), batch.column("copies"), *columns], list(_COLUMNS))


def _text_id(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _whole_text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def align_texts(docs: DataFrame, bytes_path: str, pieces_path: str) -> DataFrame:
    """Align the tokens of every different text of ``docs`` (text).

    ``bytes_path`` is the ``tokenizer.json`` of a byte-level BPE (a), ``pieces_path`` a
    SentencePiece model with byte fallback (b). Both encode a space and the text, without special
    tokens. Returns text_id (SHA-256), copies, n_a and n_b tokens, groups (stretches between
    places where tokens of both end, as ``a1,a2|b1;a3|b2,b3``), n_groups, n_links and links:
    each pair ``a << 32 | b`` of ids that share bytes, with its number of times. Null and empty
    texts, which are one, and texts that a tokenizer changes have no tokens.
    """
    texts = docs.groupBy(_whole_text().alias("text")).agg(F.count("*").alias("copies"))
    texts = texts.select(_text_id(F.col("text")).alias("text_id"), "text", "copies")
    return texts.mapInArrow(lambda batches: _align_batches(batches, bytes_path, pieces_path), ", ".join(f"{n} {t}" for n, t in _COLUMNS.items()))


def count_links(aligned: DataFrame) -> DataFrame:
    """How many documents hold each pair of linked ids: pair, documents, and whether that is the most for its a id."""
    counts = aligned.select("copies", F.inline("links")).groupBy("pair").agg(F.sum("copies").alias("documents"))
    # An id has no more partners than the other vocabulary has ids.
    same_a = Window.partitionBy(F.shiftright("pair", 32))
    return counts.withColumn("is_best", F.col("documents") == F.max("documents").over(same_a))


def measure_documents(docs: DataFrame, aligned: DataFrame, block_pairs: int = 1 << 18) -> DataFrame:
    """How usual the token links of every document of ``docs`` (doc_id, text) are in the corpus.

    ``aligned`` is the result of ``align_texts`` for these texts; columns may have been dropped
    or added. Returns doc_id, its columns but links, n_best (links whose pair is in as many
    documents as any pair of its a id) and count_sum (the documents of all links added up).
    Pair counts meet the texts in blocks of about ``block_pairs``, so what is sent to all tasks
    stays small, however many pairs there are. Rows that repeat count as documents each.
    """
    spark, folder = docs.sparkSession, new_output_dir(docs.sparkSession, "token_alignment")
    aligned.write.parquet(f"{folder}/texts")
    aligned = spark.read.parquet(f"{folder}/texts")
    count_links(aligned).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")

    blocks = max(1, -(-pairs.count() // block_pairs))
    links = aligned.select("text_id", F.inline("links"))
    sums = [F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum")]
    for block in range(blocks):
        here = F.pmod(F.xxhash64("pair"), F.lit(blocks)) == block
        found = links.where(here).join(F.broadcast(pairs.where(here)), "pair").groupBy("text_id").agg(*sums)
        found.write.mode("append").parquet(f"{folder}/sums")
    sums = spark.read.parquet(f"{folder}/sums").groupBy("text_id").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    texts = aligned.drop("links").join(sums, "text_id", "left").fillna(0, ["n_best", "count_sum"])
    texts.write.parquet(f"{folder}/measures")
    texts = spark.read.parquet(f"{folder}/measures")

    # Fewer than a thousand texts can each make up more than a thousandth of all documents.
    many = F.col("copies") > texts.agg(F.sum("copies")).first()[0] / 1000 if texts.head(1) else F.lit(False)
    keyed = docs.select("doc_id", _text_id(_whole_text()).alias("text_id"))
    often = F.broadcast(texts.where(many))
    rest = keyed.join(often.select("text_id"), "text_id", "left_anti").join(texts.where(~many), "text_id")
    return keyed.join(often, "text_id").unionByName(rest).drop("text_id", "copies")
