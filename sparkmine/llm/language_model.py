"""Scoring texts with a log-bilinear neural language model.

The model predicts the next token from the two before it. Each context token
contributes a vector; their sum is compared with a vector for every possible next class.
Classes are the most frequent words, the end of a text, and groups of rarer words that
end in the same letters. It is trained in numpy by noise-contrastive estimation on
counts of class triples over all training texts. One batched matrix product then gives
normalised log-probabilities for every context. Within a group, a word has its smoothed
share of the group's tokens, so a text's words and one unseen word per group sum to 1.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.arrow_text import split_words, text_slices
from sparkmine.session import new_output_dir

END = ""  # the token after a text's last word; no word is empty
WORD_CLASSES = 64
GROUPS = 32
CLASSES = WORD_CLASSES + GROUPS
_START = CLASSES  # context before the first word


def count_tokens(docs: DataFrame) -> DataFrame:
    """How often each token occurs over all texts, as (word, n); tasks add up before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=32 << 20):
            found = split_words(batch.column("text"))[0].value_counts()
            yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["word", "n"])
            yield pa.RecordBatch.from_pydict({"word": [END], "n": [batch.num_rows]})

    return docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Vocabulary:
    """Counts of the most frequent tokens, and totals over all tokens and over each group of rarer words."""

    words: pa.Array
    counts: np.ndarray
    least: int  # every token counted at least so often is in ``words``
    tokens: int
    distinct: int
    group_totals: np.ndarray  # tokens plus distinct words plus one, by group

    def classes(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Class of each word, and its count or -1 if it isn't among the frequent ones."""
        place = pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy()
        counts = np.where(place >= 0, np.append(self.counts, 0)[place], -1)
        endings = pc.utf8_slice_codeunits(words, -2).dictionary_encode()
        groups = np.fromiter((zlib.crc32(e.encode()) % GROUPS for e in endings.dictionary.to_pylist()), np.int64, len(endings.dictionary))
        grouped = WORD_CLASSES + groups[endings.indices.to_numpy()] if len(words) else np.zeros(0, np.int64)
        return np.where((place >= 0) & (place < WORD_CLASSES), place, grouped), counts


def build_vocabulary(counts: DataFrame, most_words: int = 1 << 19) -> Vocabulary:
    """Collect the frequent tokens, at most ``most_words`` of them, from a table of all counts."""
    octaves = counts.groupBy(F.floor(F.log2("n")).alias("octave")).agg(F.count("*").alias("words"), F.sum("n").alias("n")).collect()
    octaves.sort(key=lambda r: -r["octave"])
    least, held = 1 << 62, 0
    for r in octaves:
        if (held := held + r["words"]) > most_words:
            break
        least = 1 << r["octave"]
    frequent = counts.where(F.col("n") >= least).toArrow()
    frequent = frequent.append_column("end", pc.equal(frequent["word"], END))
    frequent = frequent.sort_by([("end", "descending"), ("n", "descending"), ("word", "ascending")])
    top = frequent["word"].slice(0, WORD_CLASSES).to_pylist()
    group = (F.crc32(F.expr("right(word, 2)").cast("binary")) % GROUPS).alias("group")
    totals = np.ones(GROUPS)
    for r in counts.where(~F.col("word").isin(top)).groupBy(group).agg((F.sum("n") + F.count("*")).alias("total")).collect():
        totals[r["group"]] += r["total"]
    words = frequent["word"].combine_chunks()
    return Vocabulary(words, frequent["n"].to_numpy(), least, sum(r["n"] for r in octaves), sum(r["words"] for r in octaves), totals)


def _sequences(batch: pa.RecordBatch, vocabulary: Vocabulary) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words with the class and count of each; the token sequence as places in them; texts' bounds in it."""
    words, bounds = split_words(batch.column("text"))
    coded = words.dictionary_encode()
    distinct = pa.concat_arrays([coded.dictionary, pa.array([END])])
    tokens = np.insert(coded.indices.to_numpy().astype(np.int64), bounds[1:], len(distinct) - 1)
    return distinct, *vocabulary.classes(distinct), tokens, bounds + np.arange(len(bounds))


def _contexts(classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of each token's class triple: two before it and itself."""
    one, two = np.roll(classes, 1), np.roll(classes, 2)
    starts = bounds[:-1]
    one[starts] = two[starts] = _START
    second = starts[starts + 1 < bounds[1:]] + 1
    two[second] = _START
    return (two * (CLASSES + 1) + one) * CLASSES + classes


def count_triples(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Occurrences of every class triple over all texts; the table's size is fixed."""
    size = (CLASSES + 1) ** 2 * CLASSES
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in text_slices(batches):
            _, classes, _, tokens, bounds = _sequences(batch, shared.value)
            total += np.bincount(_contexts(classes[tokens], bounds), minlength=size)
        cells = np.flatnonzero(total)
        for start in range(0, len(cells), 100_000):
            part = cells[start : start + 100_000]
            yield pa.RecordBatch.from_pydict({"cell": part.astype(np.int32), "n": total[part]})

    cells = docs.select("text").mapInArrow(count, "cell int, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(size, np.int64)
    table[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    return table


def train_bilinear(triples: np.ndarray, width: int = 24, steps: int = 1500, batch: int = 2048, noise: int = 8, seed: int = 7) -> np.ndarray:
    """Log10-probability of each class after each pair of classes, learned from triple counts.

    Each step draws observed triples by their counts and ``noise`` random classes for each,
    and learns to tell the observed class from the random ones.
    """
    rng = np.random.default_rng(seed)
    unigram = triples.reshape(-1, CLASSES).sum(axis=0) + 1.0
    unigram /= unigram.sum()
    far, near = (rng.normal(0, 0.1, (CLASSES + 1, width)) for _ in range(2))
    target, bias = rng.normal(0, 0.1, (CLASSES, width)), np.log(unigram)
    weights = [far, near, target, bias]
    squares = [np.full_like(w, 1e-3) for w in weights]
    cells = np.flatnonzero(triples)
    odds, noise_odds = np.cumsum(triples[cells] / max(1, triples.sum())), np.cumsum(unigram)
    rows, eye = np.arange(batch)[:, None], np.eye(CLASSES + 1)
    for step in range(steps if len(cells) else 0):
        drawn = cells[np.minimum(np.searchsorted(odds, rng.random(batch)), len(cells) - 1)]
        two, one, seen = drawn // CLASSES // (CLASSES + 1), drawn // CLASSES % (CLASSES + 1), drawn % CLASSES
        random = np.minimum(np.searchsorted(noise_odds, rng.random((batch, noise))), CLASSES - 1)
        classes = np.column_stack([seen, random])
        context = far[two] + near[one]
        scores = (context @ target.T + bias)[rows, classes] - np.log(noise * unigram)[classes]
        error = -1 / (1 + np.exp(-scores))
        error[:, 0] += 1
        spread = np.bincount((rows * CLASSES + classes).ravel(), error.ravel(), batch * CLASSES).reshape(batch, CLASSES) / batch
        back = spread @ target
        slopes = [eye[two].T @ back, eye[one].T @ back, spread.T @ context, spread.sum(axis=0)]
        for weight, square, slope in zip(weights, squares, slopes, strict=True):
            square += slope * slope
            weight += 0.3 * (1 - step / steps) * slope / np.sqrt(square)
    logits = (far[:, None, :] + near[None, :, :]).reshape(-1, width) @ target.T + bias
    logits -= logits.max(axis=1, keepdims=True)
    return ((logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))) / np.log(10)).ravel()


def score_texts(docs: DataFrame, train: Column) -> DataFrame:
    """Learn from the texts where ``train`` holds and score every text of ``docs``.

    Returns per row: doc_id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (add-one unigram model) and score (the neural model), both log10
    probabilities of the whole text with its end. A null text is just its end. Without any
    training text every token is unknown. Repeated rows are scored once each.
    """
    spark = docs.sparkSession
    folder = new_output_dir(spark, "language_model")
    learned = docs.where(F.coalesce(train, F.lit(False)))
    count_tokens(learned).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    vocabulary = build_vocabulary(counts)
    table = train_bilinear(count_triples(learned, vocabulary))
    shared = spark.sparkContext.broadcast((vocabulary, table))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, table = shared.value
        share = -np.log10(vocabulary.group_totals)
        for batch in text_slices(batches):
            distinct, classes, counts, tokens, bounds = _sequences(batch, vocabulary)
            total = lambda values, bounds=bounds: np.add.reduceat(values, bounds[:-1])
            logs = np.log10(np.maximum(counts, 0) + 1.0)
            grouped = np.where(classes >= WORD_CLASSES, share[np.maximum(classes - WORD_CLASSES, 0)] + logs, 0.0)
            model = table[_contexts(classes[tokens], bounds)] + grouped[tokens]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.nulls(batch.num_rows, pa.string()), pa.array(np.zeros(batch.num_rows, np.int64)),
                 pa.array(np.diff(bounds)), pa.array(total((counts > 0)[tokens].astype(np.int64))), pa.array(total(logs[tokens])), pa.array(total(model))],
                _PART_NAMES,
            )
            rare = np.flatnonzero((counts < 0)[tokens])
            owner = np.searchsorted(bounds, rare, side="right") - 1
            pairs, times = np.unique(owner * len(distinct) + tokens[rare], return_counts=True)
            rows, n = pairs // len(distinct), len(pairs)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(pa.array(rows)), batch.column("doc_id").take(pa.array(rows)), distinct.take(pa.array(pairs % len(distinct))),
                 pa.array(times), *[pa.array(np.zeros(n, kind)) for kind in (np.int64, np.int64, float, float)]],
                _PART_NAMES,
            )

    parts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(score, _PART_SCHEMA)
    # Rows of whole texts match no count; a key with a space, which no word has, spreads them over the tasks.
    parts = parts.withColumn("word", F.coalesce("word", F.concat(F.lit(" "), F.col("row").cast("string"))))
    found = parts.join(counts.where(F.col("n") < vocabulary.least), "word", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    rare_logs = F.sum(F.col("times") * F.log10(F.col("n") + 1))
    sums = found.groupBy("row", "doc_id").agg(
        F.sum("tokens").alias("n_tokens"),
        (F.sum("known") + F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0))).alias("n_known"),
        (F.sum("logs") + rare_logs - F.sum("tokens") * float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))).alias("base_score"),
        (F.sum("model") + rare_logs).alias("score"),
    )
    return sums.select("doc_id", "n_tokens", "n_known", F.lit(vocabulary.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


_PART_SCHEMA = "row bigint, doc_id bigint, word string, times bigint, tokens bigint, known bigint, logs double, model double"
_PART_NAMES = [field.split()[0] for field in _PART_SCHEMA.split(", ")]
