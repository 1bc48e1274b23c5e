"""Isolation Forest (Liu, Ting and Zhou, ICDM 2008) on Spark.

Fitting
    1. The ``n_trees * psi`` rows with the smallest seeded hash of their key (at
       most 51,200 rows for 200 trees of 256) are the pool. A hash cut-off taken
       from the row count leaves little more than these rows to each task. The
       pool is a uniform random sample and its size is bounded by construction,
       whatever the table size.
    2. The pool is broadcast; a DataFrame of tree ids is spread over tasks and
       each task grows its trees with NumPy (``mapInPandas``). Each tree draws
       ``psi`` pool rows with a generator seeded by (seed, tree id), so the
       forest depends on the seed and the keys only, never on partitioning.
    3. The node table (at most ``n_trees * (2 psi - 1)`` rows) is the model.

Scoring
    A vectorised ``pandas_udf`` walks every tree for a whole Arrow batch at
    once: null inputs count as 0, inputs are z-scored with the scaler,
    ``h(x)`` is the leaf depth plus ``c(leaf size)`` and
    ``s = 2 ** (-mean h / c(psi))``. ``anomaly_score = s - tau`` where ``tau``
    is the ``1 - contamination`` quantile of ``s`` over the training rows, so a
    higher score is more anomalous and a positive score is flagged.
"""

from __future__ import annotations

import json
import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.operators.stats import StandardScaler, exact_quantile, key_hash

EULER_GAMMA = 0.5772156649

# Tree growing and walking run in Python workers; ship this module's functions
# with the tasks so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NODE_SCHEMA = T.StructType([
    T.StructField("tree_id", T.IntegerType(), False),
    T.StructField("node_id", T.IntegerType(), False),
    T.StructField("feature", T.IntegerType(), False),
    T.StructField("threshold", T.DoubleType(), False),
    T.StructField("left", T.IntegerType(), False),
    T.StructField("right", T.IntegerType(), False),
    T.StructField("size", T.LongType(), False),
    T.StructField("depth", T.IntegerType(), False),
])


def average_path_length(n: float) -> float:
    """c(n): mean path length of an unsuccessful search in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + EULER_GAMMA) - 2.0 * (n - 1.0) / n


def _c_vec(sizes: np.ndarray) -> np.ndarray:
    sizes = sizes.astype(float)
    out = np.zeros_like(sizes)
    two = sizes == 2
    big = sizes > 2
    out[two] = 1.0
    out[big] = 2.0 * (np.log(sizes[big] - 1.0) + EULER_GAMMA) - 2.0 * (sizes[big] - 1.0) / sizes[big]
    return out


def grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """Grow one isolation tree on the rows of ``x``; nodes as (id, feature, threshold, left, right, size, depth)."""
    nodes: list[list] = []
    stack = [(np.arange(x.shape[0]), 0, 0)]
    nodes.append(None)
    while stack:
        idx, depth, nid = stack.pop()
        n = idx.shape[0]
        if depth >= max_depth or n <= 1:
            nodes[nid] = [nid, -1, 0.0, -1, -1, n, depth]
            continue
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        candidates = np.flatnonzero(hi > lo)
        if candidates.size == 0:
            nodes[nid] = [nid, -1, 0.0, -1, -1, n, depth]
            continue
        f = int(candidates[rng.integers(candidates.size)])
        thr = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] <= thr
        left_id, right_id = len(nodes), len(nodes) + 1
        nodes.extend([None, None])
        nodes[nid] = [nid, f, thr, left_id, right_id, n, depth]
        stack.append((idx[~go_left], depth + 1, right_id))
        stack.append((idx[go_left], depth + 1, left_id))
    return [tuple(n) for n in nodes]


@dataclass
class IsolationForestModel:
    """A fitted forest: feature order, scaler, node arrays, subsample size and threshold.

    ``rows`` and ``sample`` are known right after fitting only: how many rows
    there were to train on, and the unscaled inputs of those that at least one
    tree was grown on.
    """
    features: list[str]
    scaler: StandardScaler
    nodes: pd.DataFrame
    psi: int
    n_trees: int
    seed: int
    contamination: float
    tau: float = 0.0
    rows: int | None = None
    sample: pd.DataFrame | None = None

    # ----------------------------------------------------------- scoring
    def _packed(self) -> dict:
        """Trees as complete binary trees of equal depth, for branch-free walking.

        Node ``i`` has children ``2i + 1`` and ``2i + 2``. A leaf shallower than
        the deepest level is padded with an always-left split (threshold +inf)
        whose descendants all carry the leaf's path length, so every row walks
        exactly ``depth`` steps and ends on a bottom-level slot.
        """
        depth = int(self.nodes["depth"].max()) if len(self.nodes) else 0
        size = 2 ** (depth + 1) - 1
        feature = np.zeros((self.n_trees, size), dtype=np.int64)
        threshold = np.full((self.n_trees, size), np.inf)
        path = np.zeros((self.n_trees, size))
        nd = self.nodes
        leaf_path = (nd["depth"].to_numpy() + _c_vec(nd["size"].to_numpy()))
        for t, group in nd.assign(leaf_path=leaf_path).groupby("tree_id"):
            rows = {int(r.node_id): r for r in group.itertuples(index=False)}
            stack = [(0, 0, 0)]
            while stack:
                nid, slot, level = stack.pop()
                r = rows[nid]
                if r.feature < 0:
                    pad = [(slot, level)]
                    while pad:
                        c, lv = pad.pop()
                        path[t, c] = r.leaf_path
                        if lv < depth:
                            pad.extend([(2 * c + 1, lv + 1), (2 * c + 2, lv + 1)])
                    continue
                feature[t, slot], threshold[t, slot] = r.feature, r.threshold
                stack.extend([(int(r.left), 2 * slot + 1, level + 1), (int(r.right), 2 * slot + 2, level + 1)])
        # A value is at most a threshold exactly if its rank among the feature's thresholds is at most that of the threshold.
        ranks = np.full(feature.shape, np.iinfo(np.int32).max, np.int32)
        cuts, splits = [], np.isfinite(threshold)
        for f in range(len(self.scaler.means)):
            own = splits & (feature == f)
            cuts.append(np.unique(threshold[own]))
            ranks[own] = np.searchsorted(cuts[-1], threshold[own])
        return {"feature": feature, "rank": ranks, "cuts": cuts, "path": path, "depth": depth}

    def raw_scores(self, x: np.ndarray) -> np.ndarray:
        """s(x) for a matrix of already scaled rows."""
        p = self._packed()
        return _forest_scores(x, p, average_path_length(self.psi))

    def score_column(self, cols: Sequence[Column] | None = None) -> Column:
        """Column expression: ``s(x) - tau`` for the row's raw feature columns."""
        packed = self._packed()
        means = np.asarray(self.scaler.means, dtype=float)
        stds = np.asarray(self.scaler.stds, dtype=float)
        cpsi = average_path_length(self.psi)
        tau = float(self.tau)

        @F.pandas_udf(T.DoubleType())
        def iforest_score(*series: pd.Series) -> pd.Series:
            x = np.column_stack([s.astype("float64").fillna(0.0).to_numpy() for s in series])
            z = (x - means) / stds
            return pd.Series(_forest_scores(z, packed, cpsi) - tau)

        cols = cols if cols is not None else [F.col(f) for f in self.features]
        return iforest_score(*[c.cast("double") for c in cols])

    def transform(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """Add anomaly_score, prediction (-1 flagged, 1 normal) and is_anomaly."""
        scored = df.withColumn(prefix + "anomaly_score", self.score_column())
        s = F.col(prefix + "anomaly_score")
        return scored.withColumn(prefix + "prediction", F.when(s > 0, -1).otherwise(1)) \
                     .withColumn(prefix + "is_anomaly", s > 0)

    # ------------------------------------------------------- persistence
    def metadata(self) -> dict:
        return {"features": self.features, "scaler": self.scaler.to_dict(), "psi": self.psi,
                "n_trees": self.n_trees, "seed": self.seed, "contamination": self.contamination,
                "tau": self.tau}

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the detector as data: a Parquet node table and a JSON metadata file."""
        spark.createDataFrame(self.nodes, NODE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{path}/nodes")
        spark.createDataFrame([(json.dumps(self.metadata()),)], "meta string") \
             .coalesce(1).write.mode("overwrite").text(f"{path}/metadata")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "IsolationForestModel":
        meta = json.loads(spark.read.text(f"{path}/metadata").first()[0])
        nodes = spark.read.schema(NODE_SCHEMA).parquet(f"{path}/nodes").toPandas()
        return IsolationForestModel(list(meta["features"]), StandardScaler.from_dict(meta["scaler"]), nodes,
                                    int(meta["psi"]), int(meta["n_trees"]), int(meta["seed"]),
                                    float(meta["contamination"]), float(meta["tau"]))

    def node_table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.nodes, NODE_SCHEMA)


# Levels of a tree whose splits are all tested for all rows, which is faster than looking up each row's split.
TOP_LEVELS = 3


def _forest_scores(z: np.ndarray, p: dict, cpsi: float) -> np.ndarray:
    """s(x) for each row of ``z``: walk every tree ``depth`` steps, average the path lengths."""
    n = z.shape[0]
    if n == 0:
        return np.zeros(0)
    ranks = np.array([np.searchsorted(cuts, z[:, f]) for f, cuts in enumerate(p["cuts"])], np.int32)
    flat, rows, starts = ranks.ravel(), np.arange(n), p["feature"] * n
    total, place = np.zeros(n), np.empty(n, np.int64)
    top = min(TOP_LEVELS, p["depth"])
    for feature, start, threshold, path in zip(p["feature"], starts, p["rank"], p["path"]):
        node, turns = np.zeros(n, np.int16), []
        for level in range(top):
            first = 2 ** level - 1
            left = [ranks[feature[i]] <= threshold[i] for i in range(first, 2 * first + 1)]
            for turn in reversed(turns):    # of two siblings, the one that the row has come to
                left = [b ^ (turn & (a ^ b)) for a, b in zip(left[::2], left[1::2])]
            turns += left
            node = 2 * node + 2 - left[0]
        node = node.astype(np.int64)
        for _ in range(p["depth"] - top):
            np.take(start, node, out=place, mode="clip")
            place += rows
            left = flat.take(place, mode="clip") <= threshold.take(node, mode="clip")
            node += node
            node += 2
            node -= left
        total += path.take(node, mode="clip")
    mean_h = total / p["feature"].shape[0]
    return np.power(2.0, -mean_h / cpsi) if cpsi > 0 else np.ones(n)


def sample_pool(z: DataFrame, features: list[str], keys: Sequence[str], seed: int, n: int, size: int) -> np.ndarray:
    """The ``size`` of ``n`` rows with the smallest seeded key hash.

    The expected number of rows under the cut-off lies six deviations above
    ``size``; should it leave too few all the same, all rows are ranked.
    """
    hashed = z.withColumn("_h", key_hash(seed, *keys))
    share = (size + 6 * math.sqrt(size) + 20) / max(n, 1)
    below = hashed.filter(F.col("_h") < F.lit(int(share * 2 ** 64) - 2 ** 63)) if share < 1 else hashed
    for rows in (below, hashed):
        pool = rows.orderBy("_h", *keys).limit(size).select(*features).toPandas()
        if len(pool) == size:
            break
    return pool.to_numpy(dtype=float) if len(pool) else np.zeros((0, len(features)))


def tree_rows(seed: int, tree_id: int, pool_rows: int, psi: int) -> tuple[np.random.Generator, np.ndarray]:
    """A tree's generator, and the pool rows that it is grown on."""
    rng = np.random.default_rng([seed, int(tree_id)])
    return rng, np.sort(rng.choice(pool_rows, size=min(psi, pool_rows), replace=False)) if pool_rows else np.zeros(0, int)


def fit_isolation_forest(train: DataFrame, features: Sequence[str], key_cols: Sequence[str], *,
                         n_trees: int, contamination: float, seed: int = 42, max_samples: int = 256,
                         scaler: StandardScaler | None = None) -> IsolationForestModel:
    """Fit scaler (unless given), trees and threshold on the rows of ``train``.

    ``key_cols`` identify rows (for the seeded sample); null inputs count as 0.
    """
    spark = train.sparkSession
    features = list(features)
    if scaler is None:
        filled = train.select(*[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in features])
        scaler = StandardScaler.fit(filled, features)
    z = train.select(*key_cols, *scaler.columns(prefix="", fill_null=0.0))
    n = z.count()
    psi = max(1, min(max_samples, n))
    pool_size = min(n, n_trees * psi)
    x_pool = sample_pool(z, features, key_cols, seed, n, pool_size)
    x_bc = spark.sparkContext.broadcast(x_pool)
    max_depth = int(math.ceil(math.log2(max(psi, 2))))

    def grow(batches):
        xp = x_bc.value
        for batch in batches:
            rows = []
            for tree_id in batch["id"].tolist():
                rng, take = tree_rows(seed, tree_id, xp.shape[0], psi)
                for nid, f, thr, l, r, size, depth in grow_tree(xp[take], rng, max_depth):
                    rows.append((int(tree_id), nid, f, thr, l, r, size, depth))
            yield pd.DataFrame(rows, columns=[f.name for f in NODE_SCHEMA.fields])

    parts = max(1, min(n_trees, spark.sparkContext.defaultParallelism))
    nodes = (spark.range(n_trees, numPartitions=parts)
             .mapInPandas(grow, schema=NODE_SCHEMA).toPandas())
    x_bc.unpersist()
    used = np.unique(np.concatenate([tree_rows(seed, tree, len(x_pool), psi)[1] for tree in range(n_trees)]))
    sample = pd.DataFrame(x_pool[used] * np.array(scaler.stds) + np.array(scaler.means), columns=features)
    model = IsolationForestModel(features, scaler, nodes, psi, n_trees, seed, contamination, rows=n, sample=sample)
    # the threshold search reads the training scores several times: score once
    raw = train.select(model.score_column().alias("s")).persist(StorageLevel.MEMORY_AND_DISK)
    model.tau = exact_quantile(raw, "s", 1.0 - contamination, n)
    raw.unpersist()
    return model
