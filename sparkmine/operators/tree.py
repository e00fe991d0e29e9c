"""Exact-split binary classification tree, grown level by level on Spark.

Candidate thresholds are every distinct observed value of every feature; a row
goes left when ``x[f] <= t``. At each level one grouped job covers all open nodes:
rows are exploded to (node, feature, value) class counts, cumulative counts over
the sorted distinct values give both children of every candidate, and the best
candidate per node (highest gain rounded to 12 places, then lowest feature, then
lowest threshold; both sides non-empty) is the only thing that reaches the driver.
Nodes are numbered in level order, left before right. Every node stores its
majority label (ties to the label whose smallest row id is lowest), so the tree
can be cut at any depth.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmine.session import new_output_dir, shared_dir

CRITERIA = ("gini", "entropy")

NODE_SCHEMA = T.StructType(
    [
        T.StructField("node_id", T.LongType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("rows", T.LongType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("feature", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("gain", T.DoubleType()),
        T.StructField("left_id", T.LongType()),
        T.StructField("right_id", T.LongType()),
    ]
)


def _check_criterion(criterion: str) -> None:
    if criterion not in CRITERIA:
        raise ValueError(f"criterion must be one of {CRITERIA}, not {criterion!r}")


def impurity(counts: list[Column], n: Column, criterion: str = "gini") -> Column:
    """Gini (1 - sum p^2) or entropy (-sum p log2 p) of class counts."""
    _check_criterion(criterion)
    if criterion == "gini":
        return F.lit(1.0) - sum(((c / n) * (c / n) for c in counts), F.lit(0.0))
    return -sum((F.when(c > 0, (c / n) * F.log2(c / n)).otherwise(0.0) for c in counts), F.lit(0.0))


def impurity_of(counts, criterion: str = "gini") -> float:
    """Impurity of plain class counts (driver side)."""
    _check_criterion(criterion)
    n = float(sum(counts))
    if n == 0:
        return 0.0
    p = np.array([c / n for c in counts if c > 0])
    return float(1.0 - (p * p).sum()) if criterion == "gini" else float(-(p * np.log2(p)).sum())


def class_counts(labels: list, label: str = "label") -> list[Column]:
    """One count column per class, ``_c0``, ``_c1``, ... in the order of ``labels``."""
    return [F.count_if(F.col(label) == F.lit(c)).alias(f"_c{i}") for i, c in enumerate(labels)]


def _running_counts(batches: Iterator[pa.RecordBatch], classes: int) -> Iterator[pa.RecordBatch]:
    """Class counts added up along the sorted values of each (node, feature) within the partition."""
    part, last, held = TaskContext.get().partitionId(), None, np.zeros((1, classes), np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        node, feature = batch.column("_node").to_numpy(), batch.column("feature").to_numpy()
        counts = np.stack([batch.column(f"_c{i}").to_numpy() for i in range(classes)], 1)
        sums = np.cumsum(counts, 0)
        fresh = np.r_[(node[0], feature[0]) != last, (np.diff(node) != 0) | (np.diff(feature) != 0)]
        # What to take off: all that came before the group, or the opposite of what it had in earlier batches.
        sums -= np.r_[-held, (sums - counts)[fresh]][np.cumsum(fresh)]
        last, held = (node[-1], feature[-1]), sums[-1:]
        columns = [pa.array(np.full(len(node), part, np.int32)), *[pa.array(c) for c in sums.T]]
        yield pa.RecordBatch.from_arrays([*batch.select(["_node", "feature", "threshold"]).columns, *columns], ["_node", "feature", "threshold", "_part", *[f"_l{i}" for i in range(classes)]])


def split_gains(rows: DataFrame, labels: list, criterion: str = "gini", features: str = "features", label: str = "label") -> DataFrame:
    """Gain of every candidate (node, feature, threshold) with both sides non-empty.

    Left-side class counts are prefix sums over a feature's sorted distinct values. All
    values of all nodes and features are sorted into partitions of about equal size, however
    many one feature has; counts add up within each partition, and what the earlier
    partitions of the same feature hold is added from their totals.
    """
    folder = new_output_dir(rows.sparkSession, "split_search")
    k, order = len(labels), ["_node", "feature", "threshold"]
    values = rows.select("_node", F.posexplode(features).alias("feature", "threshold"), label).groupBy(*order).agg(*class_counts(labels, label))
    left = ", ".join(f"_l{i} bigint" for i in range(k))
    ordered = values.repartitionByRange(*order).sortWithinPartitions(*order)
    schema = f"_node bigint, feature int, threshold double, _part int, {left}"
    # Stored, so that the partitions counted are the partitions totalled.
    ordered.mapInArrow(lambda batches: _running_counts(batches, k), schema).write.parquet(folder)
    sums = rows.sparkSession.read.schema(schema).parquet(folder)
    totals = sums.groupBy("_node", "feature", "_part").agg(*[F.max(f"_l{i}").alias(f"_p{i}") for i in range(k)])
    parts = Window.partitionBy("_node", "feature").orderBy("_part")
    earlier, all_parts = parts.rowsBetween(Window.unboundedPreceding, -1), parts.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select(
        "_node", "feature", "_part",
        *[F.coalesce(F.sum(f"_p{i}").over(earlier), F.lit(0)).alias(f"_o{i}") for i in range(k)],
        *[F.sum(f"_p{i}").over(all_parts).alias(f"_t{i}") for i in range(k)],
    )
    return _gains(sums.join(offsets, ["_node", "feature", "_part"]), k, criterion)


def _gains(cum: DataFrame, k: int, criterion: str) -> DataFrame:
    left = [F.col(f"_l{i}") + F.col(f"_o{i}") for i in range(k)]
    right = [F.col(f"_t{i}") - left[i] for i in range(k)]
    total = [F.col(f"_t{i}") for i in range(k)]
    nl, nr = sum(left, F.lit(0)), sum(right, F.lit(0))
    n = nl + nr
    gain = impurity(total, n, criterion) - (nl / n) * impurity(left, nl, criterion) - (nr / n) * impurity(right, F.when(nr > 0, nr), criterion)
    return cum.where(nr > 0).select(
        "_node", F.col("feature").cast("int").alias("feature"), "threshold", F.round(gain, 12).alias("gain"),
        nl.alias("n_left"), nr.alias("n_right"),
    )


def best_splits(
    rows: DataFrame, labels: list, criterion: str = "gini", features: str = "features", label: str = "label"
) -> DataFrame:
    """The winning candidate of every node: highest gain, then lowest feature, then lowest threshold.

    A grouped minimum of (-gain, feature, threshold), combined map-side, so a node's
    candidates never meet in one task.
    """
    gains = split_gains(rows, labels, criterion, features, label)
    key = F.struct((-F.col("gain")).alias("neg"), F.col("feature").alias("feature"), F.col("threshold").alias("threshold"))
    best = gains.groupBy("_node").agg(F.min(F.struct(key.alias("k"), F.col("n_left"), F.col("n_right"))).alias("_b"))
    return best.select(
        "_node",
        F.col("_b.k.feature").alias("feature"),
        F.col("_b.k.threshold").alias("threshold"),
        (-F.col("_b.k.neg")).alias("gain"),
        F.col("_b.n_left").alias("n_left"),
        F.col("_b.n_right").alias("n_right"),
    )


@dataclass
class TreeModel:
    """A fitted tree as its node table, plus per-level fit times in seconds."""

    nodes: list[dict]
    labels: list = field(default_factory=list)
    level_seconds: list[float] = field(default_factory=list)

    def by_id(self) -> dict:
        return {n["node_id"]: n for n in self.nodes}

    def max_depth(self) -> int:
        return max(n["depth"] for n in self.nodes)

    def cut(self, depth: int) -> TreeModel:
        """The same tree with nodes at ``depth`` turned into leaves."""
        kept = []
        for n in self.nodes:
            if n["depth"] > depth:
                continue
            m = dict(n)
            if m["depth"] == depth and m["left_id"] is not None:
                m.update(feature=None, threshold=None, gain=None, left_id=None, right_id=None)
            kept.append(m)
        return TreeModel(kept, self.labels, self.level_seconds[: depth + 1])

    def to_df(self, spark: SparkSession) -> DataFrame:
        cols = [f.name for f in NODE_SCHEMA.fields]
        return spark.createDataFrame([tuple(n[c] for c in cols) for n in self.nodes], NODE_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the node table as Parquet."""
        self.to_df(spark).coalesce(1).write.mode("errorifexists").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> TreeModel:
        rows = spark.read.parquet(path).orderBy("node_id").collect()
        return TreeModel([r.asDict() for r in rows])

    def predict(self, df: DataFrame, features: str = "features", out: str = "prediction") -> DataFrame:
        """Route rows from the root: left when features[f] <= t; null, NaN or missing values go right."""
        return df.withColumn(out, F.get(_node_table(self.nodes), node_of(self.nodes, features))["prediction"])


def _node_table(nodes: list[dict]) -> Column:
    """The nodes of a tree, by id, as one constant."""
    fields = ("feature", "threshold", "left_id", "right_id", "prediction")
    stored = json.dumps([{f: n[f] for f in fields} for n in nodes])
    return F.from_json(F.lit(stored), "array<struct<feature: int, threshold: double, left_id: int, right_id: int, prediction: int>>")


def node_of(nodes: list[dict], features: str) -> Column:
    """The node that a row ends up in, found by one step down the tree for each level."""
    table = _node_table(nodes)

    def step(at: Column, _: Column) -> Column:
        node = F.get(table, at)
        goes_left = F.get(F.col(features), node["feature"]) <= node["threshold"]
        return F.when(node["feature"].isNull(), at).when(goes_left, node["left_id"]).otherwise(node["right_id"])

    return F.aggregate(F.array_repeat(F.lit(0), max(n["depth"] for n in nodes)), F.lit(0), step)


def fit_tree(
    df: DataFrame,
    max_depth: int = 10,
    min_samples_split: int = 2,
    criterion: str = "gini",
    features: str = "features",
    label: str = "label",
    id_col: str = "row_id",
) -> TreeModel:
    """Grow the tree greedily from depth 0 on valid rows (no null or NaN features).

    A node is a leaf when it has fewer than ``min_samples_split`` rows, is pure, is
    at ``max_depth`` or has no split with two non-empty sides. Rows are stored once
    in the shared folder; each level finds their nodes from the tree grown so far.
    """
    _check_criterion(criterion)
    shared_dir(df.sparkSession)
    labels = sorted(r[0] for r in df.select(label).distinct().collect())
    stored = df.select(id_col, features, label).checkpoint()
    rows = stored.withColumn("_node", F.lit(0).cast("bigint"))
    nodes: list[dict] = []
    open_ids, depth, next_id, level_seconds = [0], 0, 1, []
    while open_ids:
        t0 = time.perf_counter()
        stats = rows.groupBy("_node", label).agg(F.count(F.lit(1)).alias("n"), F.min(id_col).alias("first")).collect()
        per: dict = {}
        for r in stats:
            per.setdefault(r["_node"], {})[r[label]] = (r["n"], r["first"])
        splittable = []
        level = {}
        for i in open_ids:
            counts = per.get(i, {})
            n = sum(c for c, _ in counts.values())
            pred = min(counts.items(), key=lambda kv: (-kv[1][0], kv[1][1]))[0] if counts else None
            level[i] = dict(node_id=i, depth=depth, rows=n, prediction=pred, feature=None, threshold=None, gain=None, left_id=None, right_id=None)
            if n >= min_samples_split and len(counts) > 1 and depth < max_depth:
                splittable.append(i)
        chosen = {}
        if splittable:
            cand = rows.where(F.col("_node").isin(splittable))
            for r in best_splits(cand, labels, criterion, features, label).collect():
                chosen[r["_node"]] = r
        new_open = []
        for i in open_ids:
            if i in chosen:
                r = chosen[i]
                level[i].update(feature=int(r["feature"]), threshold=float(r["threshold"]), gain=float(r["gain"]), left_id=next_id, right_id=next_id + 1)
                new_open += [next_id, next_id + 1]
                next_id += 2
            nodes.append(level[i])
        if new_open:
            # The children are leaves until the next level splits them.
            children = [{"depth": depth + 1, "feature": None, "threshold": None, "left_id": None, "right_id": None, "prediction": None} for _ in new_open]
            located = stored.withColumn("_node", node_of(nodes + children, features).cast("bigint"))
            rows = located.where(F.col("_node") >= new_open[0])
        level_seconds.append(time.perf_counter() - t0)
        open_ids = new_open
        depth += 1
    return TreeModel(sorted(nodes, key=lambda n: n["node_id"]), labels, level_seconds)


def threshold_text(t: float) -> str:
    """Shortest decimal that reads back as exactly ``t``."""
    return np.format_float_positional(t, trim="-")


def describe(model: TreeModel, spark: SparkSession) -> DataFrame:
    """One row per node: its rule from the root, depth, rows, prediction and whether it is a leaf."""
    nodes = model.by_id()
    rules = {0: []}
    for n in sorted(model.nodes, key=lambda n: n["node_id"]):
        if n["left_id"] is not None:
            cond = f"x[{n['feature']}] {{}} {threshold_text(n['threshold'])}"
            rules[n["left_id"]] = rules[n["node_id"]] + [cond.format("<=")]
            rules[n["right_id"]] = rules[n["node_id"]] + [cond.format(">")]
    out = [
        (n["node_id"], n["depth"], " AND ".join(rules[n["node_id"]]), n["rows"], n["prediction"], n["left_id"] is None)
        for n in sorted(nodes.values(), key=lambda n: n["node_id"])
    ]
    return spark.createDataFrame(out, "node_id long, depth int, rule string, rows long, prediction int, is_leaf boolean")


def label_impurity(df: DataFrame, label: str = "label") -> DataFrame:
    """Entropy and Gini impurity of the label distribution."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    p = F.col("n") / F.sum("n").over(Window.partitionBy())
    shares = counts.select(p.alias("p"))
    return shares.agg((-F.sum(F.col("p") * F.log2("p"))).alias("entropy"), (F.lit(1.0) - F.sum(F.col("p") * F.col("p"))).alias("gini"))


def information_gain(df: DataFrame, feature: int, threshold: float, features: str = "features", label: str = "label") -> DataFrame:
    """Gain of one split under each criterion, with the sizes of both sides."""
    side = F.when(F.element_at(F.col(features), feature + 1) <= threshold, "l").otherwise("r")
    counts = df.groupBy(label, side.alias("side")).agg(F.count(F.lit(1)).alias("n")).collect()
    left = {r[label]: r["n"] for r in counts if r["side"] == "l"}
    right = {r[label]: r["n"] for r in counts if r["side"] == "r"}
    labels = sorted(set(left) | set(right))
    lc, rc = [left.get(c, 0) for c in labels], [right.get(c, 0) for c in labels]
    tc = [a + b for a, b in zip(lc, rc)]
    nl, nr, n = sum(lc), sum(rc), sum(tc)
    out = []
    for crit in CRITERIA:
        if nl == 0 or nr == 0:
            gain = 0.0
        else:
            gain = impurity_of(tc, crit) - nl / n * impurity_of(lc, crit) - nr / n * impurity_of(rc, crit)
        out.append((crit, float(gain), int(nl), int(nr)))
    return df.sparkSession.createDataFrame(out, "criterion string, gain double, n_left long, n_right long")


def majority_label(df: DataFrame, label: str = "label", id_col: str = "row_id") -> DataFrame:
    """The most frequent label, ties to the label whose smallest row id is lowest."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"), F.min(id_col).alias("_first"))
    best = counts.agg(F.min_by(F.struct(label, "n"), F.struct(-F.col("n"), F.col("_first"))).alias("b"))
    return best.select(F.col(f"b.{label}").alias("label"), F.col("b.n").alias("n"))



# Reference SQL (DuckDB) over the raw labeled_rows table.
VALID_ROWS_CTE = """v AS (
  SELECT * FROM labeled_rows
  WHERE len(features) = 6 AND NOT list_bool_or([x IS NULL OR isnan(x) FOR x IN features])
)"""

LABEL_IMPURITY_SQL = """WITH c AS (SELECT label, count(*) AS n FROM labeled_rows GROUP BY label),
p AS (SELECT n / sum(n) OVER () AS p FROM c)
SELECT -sum(p * log2(p)) AS entropy, 1 - sum(p * p) AS gini FROM p"""

MAJORITY_LABEL_SQL = f"""WITH {VALID_ROWS_CTE}
SELECT label, count(*) AS n FROM v GROUP BY label ORDER BY count(*) DESC, min(row_id) LIMIT 1"""

INFORMATION_GAIN_SQL = f"""WITH {VALID_ROWS_CTE},
c AS (SELECT label, count(*) FILTER (WHERE features[1] <= 15.0) AS l, count(*) FILTER (WHERE NOT features[1] <= 15.0) AS r
      FROM v GROUP BY label),
t AS (SELECT sum(l) AS nl, sum(r) AS nr, sum(l + r) AS n FROM c),
g AS (SELECT 1 - sum(((l + r) / t.n) ^ 2) AS gp,
             1 - sum(CASE WHEN t.nl > 0 THEN (l / t.nl) ^ 2 ELSE 0 END) AS gl,
             1 - sum(CASE WHEN t.nr > 0 THEN (r / t.nr) ^ 2 ELSE 0 END) AS gr,
             -sum(CASE WHEN l + r > 0 THEN ((l + r) / t.n) * log2((l + r) / t.n) ELSE 0 END) AS ep,
             -sum(CASE WHEN l > 0 THEN (l / t.nl) * log2(l / t.nl) ELSE 0 END) AS el,
             -sum(CASE WHEN r > 0 THEN (r / t.nr) * log2(r / t.nr) ELSE 0 END) AS er,
             any_value(t.nl) AS nl, any_value(t.nr) AS nr, any_value(t.n) AS n
      FROM c, t)
SELECT 'gini' AS criterion, CASE WHEN nl = 0 OR nr = 0 THEN 0.0 ELSE gp - nl / n * gl - nr / n * gr END AS gain,
       CAST(nl AS BIGINT) AS n_left, CAST(nr AS BIGINT) AS n_right FROM g
UNION ALL
SELECT 'entropy', CASE WHEN nl = 0 OR nr = 0 THEN 0.0 ELSE ep - nl / n * el - nr / n * er END,
       CAST(nl AS BIGINT), CAST(nr AS BIGINT) FROM g"""

BEST_SPLIT_SQL = f"""WITH {VALID_ROWS_CTE},
e AS (SELECT label, unnest(features) AS x, unnest(range(6)) AS f FROM v),
pv AS (SELECT f, x, count(*) FILTER (WHERE label = 0) AS c0, count(*) FILTER (WHERE label = 1) AS c1,
              count(*) FILTER (WHERE label = 2) AS c2 FROM e GROUP BY f, x),
cu AS (SELECT f, x,
              sum(c0) OVER w AS l0, sum(c1) OVER w AS l1, sum(c2) OVER w AS l2,
              sum(c0) OVER (PARTITION BY f) AS t0, sum(c1) OVER (PARTITION BY f) AS t1, sum(c2) OVER (PARTITION BY f) AS t2
       FROM pv WINDOW w AS (PARTITION BY f ORDER BY x ROWS UNBOUNDED PRECEDING)),
g AS (SELECT f, x, l0 + l1 + l2 AS nl, (t0 - l0) + (t1 - l1) + (t2 - l2) AS nr, t0 + t1 + t2 AS n, * FROM cu),
s AS (SELECT f, x, round(
        (1 - ((t0 / n) ^ 2 + (t1 / n) ^ 2 + (t2 / n) ^ 2))
        - nl / n * (1 - ((l0 / nl) ^ 2 + (l1 / nl) ^ 2 + (l2 / nl) ^ 2))
        - nr / n * (1 - (((t0 - l0) / nr) ^ 2 + ((t1 - l1) / nr) ^ 2 + ((t2 - l2) / nr) ^ 2)), 12) AS gain
      FROM g WHERE nr > 0)
SELECT CAST(f AS INTEGER) AS feature, x AS threshold, gain FROM s ORDER BY gain DESC, f, x LIMIT 1"""
