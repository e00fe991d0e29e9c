"""Exact Jaccard join of documents on word n-grams with partitioned signatures.

Two sets of sizes a and b with Jaccard similarity of at least s differ in at most
k = (a + b)(1 - s)/(1 + s) elements. If the n-grams are hashed into somewhat more than
k + 1 parts, most parts of two similar sets are equal. A signature is the content of one
part; the k + 1 signatures of lowest hash are enough for any two similar sets of a size
band to share one. Equal sets are one node from the start. Nodes that share a signature
are first compared with two members only, then those outside the signature's largest group
with one more. All further pairs of the signature are compared unless both nodes are in
one group already, so groups of copies stay cheap and no link between groups is missed.
Sizes and sketches rule out most pairs before any n-grams are moved.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.llm.arrow_text import mix, shingle_hashes, split_words, text_slices, word_hashes
from sparkmine.llm.components import connected_components
from sparkmine.session import new_output_dir

_BAND_GROWTH = 1.5
# Each set also has a sketch: for each of 512 hash values, whether an even or odd number of its n-grams has it.
# Two sketches differ in no more places than the sets have elements apart, which rules out most pairs early.
_SKETCH = [f"sketch{i}" for i in range(8)]


def document_sets(text: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of every text, sorted within it, and the texts' bounds.

    A text of fewer words than ``width`` has its whole sequence as one n-gram.
    """
    words, bounds = split_words(text)
    hashes, sizes = word_hashes(words), np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    grams = shingle_hashes(hashes, width)
    whole = owner[: len(grams)] == owner[width - 1 :] if len(grams) else np.zeros(0, bool)
    short = np.flatnonzero((sizes > 0) & (sizes < width))
    single = [shingle_hashes(hashes[bounds[i] : bounds[i + 1]], int(sizes[i])) for i in short]
    grams = np.concatenate([grams[whole], *single])
    owner = np.concatenate([owner[: len(whole)][whole], short])
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    fresh = np.r_[True, (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])][: len(grams)]
    grams, owner = grams[fresh], owner[fresh]
    return grams, np.searchsorted(owner, np.arange(len(sizes) + 1))


def set_keys(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit key for each set; equal sets have equal keys."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)])
    return mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


@cache
def size_bands(percent: int, largest: int = 1 << 40) -> tuple[np.ndarray, np.ndarray]:
    """Upper size of each band, and how much two similar sets can differ if the smaller is in it."""
    tops = [1]
    while tops[-1] < largest:
        tops.append(max(tops[-1] + 1, int(tops[-1] * _BAND_GROWTH)))
    differ = [(top + top * 100 // percent) * (100 - percent) // (100 + percent) for top in tops]
    return np.array(tops), np.array(differ)


def signatures(grams: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of all sets, and the place of the set that each belongs to.

    A set signs for the band of its own size, as the smaller partner, and for the band
    before if a set of that band can be similar to it.
    """
    tops, differ = size_bands(percent)
    sizes = np.diff(bounds)
    own = np.searchsorted(tops, sizes)
    found, owners = [], []
    for band in (own, own - 1):
        fits = (sizes > 0) & (band >= 0) & (sizes <= tops[band] * 100 // percent) & (differ[band] > 0)
        chosen = np.flatnonzero(fits)
        if not len(chosen):
            continue
        most = differ[band[chosen]]
        parts = (most + 1) * 23 // 20 + 2
        starts = np.cumsum(parts) - parts
        place = np.repeat(np.arange(len(chosen)), sizes[chosen])
        inside = np.repeat(bounds[chosen] - np.cumsum(sizes[chosen]) + sizes[chosen], sizes[chosen]) + np.arange(len(place))
        element = grams[inside]
        cell = starts[place] + (element % parts[place].astype(np.uint64)).astype(np.int64)
        content = np.zeros(int(parts.sum()), np.uint64)
        np.add.at(content, cell, mix(element))
        filled = np.flatnonzero(np.bincount(cell, minlength=len(content)))
        holder = np.searchsorted(starts, filled, side="right") - 1
        label = (band[chosen][holder].astype(np.uint64) << np.uint64(40)) + (filled - starts[holder]).astype(np.uint64)
        tokens = mix(content[filled] + mix(label + np.uint64(1)))
        order = np.lexsort((tokens, holder))
        tokens, holder = tokens[order], holder[order]
        first = np.searchsorted(holder, np.arange(len(chosen) + 1))
        rank = np.arange(len(holder)) - first[holder]
        low = rank <= most[holder]
        found.append(tokens[low])
        owners.append(chosen[holder[low]])
        # With too few filled parts two similar sets may share none; such sets also sign with single n-grams.
        for i in np.flatnonzero(np.diff(first) <= most):
            own_grams = grams[bounds[chosen[i]] : bounds[chosen[i] + 1]]
            prefix = np.sort(mix(own_grams + np.uint64(band[chosen[i]])))[: len(own_grams) - -(-len(own_grams) * percent // 100) + 1]
            found.append(prefix)
            owners.append(np.full(len(prefix), chosen[i]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(found).view(np.int64), np.concatenate(owners)


def _describe(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, node, sketch columns) for every row."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=4 << 20):
            grams, bounds = document_sets(batch.column("text"), width)
            sets = len(bounds) - 1
            cell = np.repeat(np.arange(sets), np.diff(bounds)) * 512 + (mix(grams) % np.uint64(512)).astype(np.int64)
            odd = np.packbits((np.bincount(cell, minlength=sets * 512) & 1).astype(np.uint8)).view(np.int64).reshape(sets, 8)
            columns = [batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(set_keys(grams, bounds)), *[pa.array(odd[:, i].copy()) for i in range(8)]]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "node", *_SKETCH])

    return docs.mapInArrow(describe, f"doc_id bigint, n_shingles bigint, node bigint, {', '.join(f'{c} bigint' for c in _SKETCH)}")


def _sign(docs: DataFrame, width: int, percent: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)
        for batch in text_slices(batches, max_bytes=4 << 20):
            grams, bounds = document_sets(batch.column("text"), width)
            nodes = set_keys(grams, bounds)
            tokens, owner = signatures(grams, bounds, percent)
            # Copies within a task sign once, so a popular text does not crowd its signatures.
            once = np.zeros(len(nodes), bool)
            once[np.unique(nodes, return_index=True)[1]] = True
            once &= ~np.isin(nodes, seen)
            seen = np.concatenate([seen, nodes[once]])
            keep = once[owner]
            yield pa.RecordBatch.from_arrays([pa.array(tokens[keep]), pa.array(nodes[owner[keep]])], ["signature", "node"])

    return docs.mapInArrow(sign, "signature bigint, node bigint")


def _load_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """(node, grams) for every wanted doc_id."""

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=4 << 20):
            grams, bounds = document_sets(batch.column("text"), width)
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(grams.view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(set_keys(grams, bounds)), lists], ["node", "grams"])

    return docs.join(wanted, "doc_id", "left_semi").mapInArrow(load, "node bigint, grams array<bigint>")


def _named(columns: list[str], end: str) -> list[Column]:
    return [F.col(c).alias(f"{c}_{end}") for c in columns]


def _may_match(percent: int) -> Column:
    """False only for pairs whose sizes or sketches show that they aren't similar enough."""
    apart = sum((F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in _SKETCH), F.lit(0))
    sizes = (F.col("size_a") * 100 >= F.col("size_b") * percent) & (F.col("size_b") * 100 >= F.col("size_a") * percent)
    return sizes & (apart * (100 + percent) <= (F.col("size_a") + F.col("size_b")) * (100 - percent))


def _store(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The links (a, b) among the ``pairs`` (node_a, node_b): those whose sets are similar enough."""
    left = pairs.join(sets.select(*_named(["node", "grams"], "a")), "node_a")
    both = left.join(sets.select(*_named(["node", "grams"], "b")), "node_b")
    common = F.size(F.array_intersect("grams_a", "grams_b")).cast("bigint")
    total = F.size("grams_a") + F.size("grams_b") - common
    return both.where(common * 100 >= total * percent).select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))


def _open_signatures(shared: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Nodes of signatures that several groups of linked nodes share, with their ``component`` and the signature's ``largest`` one."""
    groups = connected_components(links).withColumnRenamed("id", "node")
    placed = shared.select("signature", "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = placed.groupBy("signature", "component").agg(F.count("*").alias("nodes"))
    largest = sizes.groupBy("signature").agg(F.max_by("component", "nodes").alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    return placed.join(largest.select("signature", "largest"), "signature").join(nodes.select("node", "size", *_SKETCH), "node")


def _with_one_member(placed: DataFrame, percent: int) -> DataFrame:
    """Plausible pairs of a node outside its signature's largest group and one member of that group, drawn for each signature."""
    draw = F.col("node").bitwiseXOR(F.col("signature"))
    traits = ["node", "size", *_SKETCH]
    drawn = placed.where("component = largest").groupBy("signature").agg(F.min_by(F.struct(*traits), draw).alias("member"))
    drawn = drawn.select("signature", *[F.col(f"member.{c}").alias(f"{c}_b") for c in traits])
    others = placed.where("component != largest").select("signature", *_named(traits, "a"))
    return others.join(drawn, "signature").where(_may_match(percent))


def _with_all_others(placed: DataFrame, percent: int) -> DataFrame:
    """Plausible pairs of nodes that share a signature but no group; at least one of them is outside the largest group."""
    traits = ["node", "size", *_SKETCH, "component"]
    one = placed.select("signature", "largest", *_named(traits, "a"))
    two = placed.where("component != largest").select("signature", *_named(traits, "b"))
    # Two nodes outside the largest group would meet twice.
    once = (F.col("component_a") == F.col("largest")) | (F.col("node_a") < F.col("node_b"))
    return one.join(two, "signature").where((F.col("component_a") != F.col("component_b")) & once & _may_match(percent))


def group_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose n-gram sets have a Jaccard similarity of ``percent`` or more.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that links lead to.
    Words are split at ASCII white space and A-Z is lower-cased. Null texts and texts without
    words have no n-gram and stay alone. Repeated rows are answered once each.
    """
    spark, folder = docs.sparkSession, new_output_dir(docs.sparkSession, "jaccard_join")
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    _describe(docs, width).write.parquet(f"{folder}/documents")
    described = spark.read.parquet(f"{folder}/documents")
    nodes = described.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in ["n_shingles", *_SKETCH]])
    nodes = _store(nodes.withColumnRenamed("n_shingles", "size"), f"{folder}/nodes")
    shared = _store(_share(_sign(docs, width, percent)), f"{folder}/shared")

    traits = ["node", "size", *_SKETCH]
    stars = shared.select(F.col("node").alias("a"), F.explode(F.array("least", "most")).alias("b")).where("a != b")
    stars = stars.select(F.least("a", "b").alias("node_a"), F.greatest("a", "b").alias("node_b")).distinct()
    stars = stars.join(nodes.select(*_named(traits, "a")), "node_a").join(nodes.select(*_named(traits, "b")), "node_b").where(_may_match(percent))
    links, sets = None, None
    for step, meet in enumerate([None, _with_one_member, _with_all_others]):
        met = meet(_open_signatures(shared, nodes, links), percent) if meet else stars
        pairs = met.select(F.least("node_a", "node_b").alias("node_a"), F.greatest("node_a", "node_b").alias("node_b")).distinct()
        pairs = _store(pairs, f"{folder}/pairs{step}")
        # N-grams are read again only for nodes in a pair, once each. The list is written first, so that Spark
        # knows its size and moves the texts only if it is large.
        wanted = nodes.join(pairs.select(F.explode(F.array("node_a", "node_b")).alias("node")), "node", "left_semi")
        wanted = wanted.join(sets, "node", "left_anti") if sets else wanted
        loaded = _store(_load_sets(docs, _store(wanted.select("doc_id"), f"{folder}/wanted{step}"), width), f"{folder}/sets{step}")
        sets = sets.union(loaded) if sets else loaded
        found = _store(_similar(pairs, sets, percent), f"{folder}/links{step}")
        links = links.union(found) if links else found
    groups = connected_components(links).withColumnRenamed("id", "node")

    named = nodes.join(groups, "node").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = groups.join(named, "component").select("node", "component_id")
    answers = nodes.join(named, "node", "left").select("node", F.coalesce("component_id", "doc_id").alias("component_id"))
    return described.join(answers, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _share(signed: DataFrame) -> DataFrame:
    """Signatures that several nodes have, with the least and the greatest of their nodes."""
    same = Window.partitionBy("signature")
    ends = signed.withColumn("least", F.min("node").over(same)).withColumn("most", F.max("node").over(same))
    return ends.where("least < most").distinct()
