"""Approximate nearest neighbours from robust-pruned directed graphs, one per shard of the vectors.

Every vector is searched for in the graph so far; the vectors met on the way
are its possible neighbours. Relaxed distance pruning keeps those that no
kept neighbour is clearly closer to, which leaves long edges as well as
short ones. Queries run a beam search in every shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.llm.arrow import expand
from tidewatch.session import reuse

NEAREST = 10
SHARD_ROWS = 5000
# Edges that pruning leaves a vertex, and edges it may have before it is pruned again.
DEGREE, MOST_EDGES = 24, 40
# Places where every search starts, so that it finds its way between clusters.
ENTRIES = 32
BEAM = 64
RELAXATION = 1.2
# Searches run together, and vertices that each of them expands at a time.
TOGETHER = 256
EXPANDED = 4


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, not zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def prune(points: np.ndarray, centres: np.ndarray, options: np.ndarray, degree: int = DEGREE,
          relaxation: float = RELAXATION) -> np.ndarray:
    """Neighbours for each centre from its options (-1: none): the closest one, again and again.

    Each choice removes the options that are closer to it, by the factor
    ``relaxation``, than to the centre.
    """
    rows = np.arange(len(centres))
    options = np.sort(options, axis=1)
    twice = np.append(np.zeros((len(options), 1), bool), options[:, 1:] == options[:, :-1], axis=1)
    places = points[options]
    far = ((places - points[centres][:, None]) ** 2).sum(axis=2)
    squares = (places ** 2).sum(axis=2)
    apart = squares[:, :, None] + squares[:, None] - 2 * places @ places.transpose(0, 2, 1)
    open_distance = np.where(twice | (options < 0) | (options == centres[:, None]), np.inf, far)
    chosen = np.full((len(centres), degree), -1)
    for i in range(degree):
        best = open_distance.argmin(axis=1)
        found = open_distance[rows, best] < np.inf
        if not found.any():
            break
        chosen[:, i] = np.where(found, options[rows, best], -1)
        open_distance[(relaxation ** 2 * apart[rows, best] <= far) & found[:, None]] = np.inf
        open_distance[rows, best] = np.inf
    return chosen


class Graph:
    """A search graph over some points; ``edges`` has up to MOST_EDGES neighbours of each (-1: none)."""

    def __init__(self, points: np.ndarray, seed: int = 5):
        self.points = points
        rng = np.random.default_rng(seed)
        n = len(points)
        order = rng.permutation(n)
        self.entries = order[:ENTRIES]
        self.edges = np.full((n, MOST_EDGES), -1)
        for part in np.array_split(order, -(-n // TOGETHER)):
            met = self.search(points[part], BEAM)[0]
            # Vertices of one batch don't meet each other in the graph yet, so some of them are offered too.
            offered = rng.choice(part, (len(part), min(len(part), DEGREE)))
            self.edges[part, :DEGREE] = prune(points, part, np.concatenate([met, self.edges[part], offered], axis=1))
            self.link_back(part)

    def link_back(self, part: np.ndarray) -> None:
        """Give the new neighbours of some vertices an edge back; those with too many edges are pruned."""
        sources = np.repeat(part, DEGREE)
        ends = self.edges[part, :DEGREE].ravel()
        sources, ends = sources[ends >= 0], ends[ends >= 0]
        order = np.argsort(ends, kind="stable")
        sources, ends = sources[order], ends[order]
        vertices, first, counts = np.unique(ends, return_index=True, return_counts=True)
        used = (self.edges[vertices] >= 0).sum(axis=1)
        place = np.arange(len(ends)) - np.repeat(first, counts) + np.repeat(used, counts)
        fits = np.repeat(used + counts <= MOST_EDGES, counts)
        self.edges[ends[fits], place[fits]] = sources[fits]
        crowded = np.flatnonzero(used + counts > MOST_EDGES)
        crowded = crowded[np.argsort(counts[crowded])]      # so that rows of similar length are pruned together
        for group in np.array_split(crowded, -(-len(crowded) // 64)) if len(crowded) else []:
            new = np.full((len(group), int(counts[group].max())), -1)
            row = np.repeat(np.arange(len(group)), counts[group])
            new[row, expand(np.zeros(len(group), np.int64), counts[group])] = sources[expand(first[group], counts[group])]
            options = np.concatenate([self.edges[vertices[group]], new], axis=1)
            self.edges[vertices[group]] = -1
            self.edges[vertices[group], :DEGREE] = prune(self.points, vertices[group], options)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The closest vertices met by a beam search for each query, and their distances; -1 and inf where fewer."""
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(self.points) + 1), bool)
        ids = np.full((len(queries), beam), -1)
        distances = np.full((len(queries), beam), np.inf)
        away = np.linalg.norm(queries[:, None] - self.points[self.entries], axis=2)
        order = np.argsort(away, axis=1)[:, :beam]
        ids[:, :order.shape[1]] = self.entries[order]
        distances[:, :order.shape[1]] = away[rows, order]
        seen[:, self.entries] = True
        seen[:, -1] = True
        waiting = ids >= 0
        while waiting.any():
            # The beam is sorted, so the first vertices not yet expanded are the closest.
            turn = waiting & (np.cumsum(waiting, axis=1) <= EXPANDED)
            waiting &= ~turn
            picks = np.argsort(~turn, axis=1, kind="stable")[:, :EXPANDED]
            vertices = np.where(turn[rows, picks], ids[rows, picks], -1)
            found = np.where(vertices[:, :, None] >= 0, self.edges[vertices], -1).reshape(len(queries), -1)
            found = np.sort(found, axis=1)
            new = ~seen[rows, found]
            new[:, 1:] &= found[:, 1:] != found[:, :-1]
            seen[rows, found] = True
            width = int(new.sum(axis=1).max())
            if not width:
                continue
            found = np.take_along_axis(np.where(new, found, -1), np.argsort(~new, axis=1, kind="stable")[:, :width], axis=1)
            away = np.where(found >= 0, np.linalg.norm(self.points[found] - queries[:, None], axis=2), np.inf)
            every = np.concatenate([distances, away], axis=1)
            order = np.argsort(every, axis=1, kind="stable")[:, :beam]
            distances = every[rows, order]
            ids = np.concatenate([ids, found], axis=1)[rows, order]
            waiting = np.concatenate([waiting, found >= 0], axis=1)[rows, order]
        return ids, distances


def nearest_in_shard(graph: Graph, vectors: np.ndarray, ids: list[list[int]], names: list[int],
                     queries: np.ndarray, nearest: int) -> list[tuple[int, int, float]]:
    """(query, vector, distance) for the nearest vectors of one shard, ties to the smaller id."""
    found = graph.search(queries.astype(np.float32), max(BEAM, 2 * nearest))[0][:, :2 * nearest]
    exact = np.sqrt(((vectors[found] - queries[:, None]) ** 2).sum(axis=2))
    out = []
    for name, places, gaps in zip(names, found.tolist(), exact.tolist(), strict=True):
        near = [(gap, i) for gap, place in zip(gaps, places, strict=True) if place >= 0 for i in ids[place] if i != name]
        out += [(name, i, gap) for gap, i in sorted(near)[:nearest]]
    return out


def nearest_neighbours(vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding",
                       nearest: int = NEAREST) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest other rows found for each query row, by Euclidean distance.

    Vectors that are null, zero or hold anything but finite numbers take no
    part, and rows without a key neither; all vectors have one length. Equal
    vectors are indexed once with their smallest keys, which are all that a
    result can hold. Ties go to the smaller key.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                          is_query.alias("asks")).where(F.col("id").isNotNull() & usable(F.col("vector")))
    copies = Window.partitionBy("vector").orderBy("id")
    distinct = reuse(rows.select("id", "vector").distinct().withColumn("place", F.row_number().over(copies))
                     .where(F.col("place") <= nearest + 1).groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    shards = max(1, -(-distinct.count() // SHARD_ROWS))
    indexed = distinct.select(F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"),
                              F.lit(None).cast("long").alias("query"), "ids", "vector")
    asked = rows.where("asks").select("id", "vector").distinct().select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.col("id").alias("query"),
        F.array().cast("array<long>").alias("ids"), "vector")
    ordered = indexed.union(asked).repartition(shards, "shard") \
        .sortWithinPartitions("shard", F.col("query").asc_nulls_first(), "ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, points, ids, graph = None, [], [], None
        for batch in batches:
            numbers = batch.column("shard").to_numpy()
            edges = np.flatnonzero(np.append(True, numbers[1:] != numbers[:-1])).tolist() + [len(numbers)]
            for start, end in zip(edges[:-1], edges[1:], strict=True):
                if numbers[start] != shard:
                    shard, points, ids, graph = numbers[start], [], [], None
                part = batch.slice(start, end - start)
                lists = part.column("vector")
                values = lists.flatten().to_numpy().reshape(len(lists), -1)
                names = part.column("query").to_pylist()
                held = names.count(None)
                if held:
                    points.append(values[:held])
                    ids += part.column("ids").slice(0, held).to_pylist()
                if held == len(names) or not ids:
                    continue
                if graph is None:
                    stored = np.concatenate(points)
                    graph = Graph(stored.astype(np.float32))
                for at in range(held, len(names), TOGETHER):
                    found = nearest_in_shard(graph, stored, ids, names[at:at + TOGETHER][:], values[at:at + TOGETHER], nearest)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([x[i] for x in found], k) for i, k in enumerate((pa.int64(), pa.int64(), pa.float64()))],
                        names=["query_id", "vec_id", "score"])

    found = ordered.mapInArrow(run, "query_id long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def vector_search(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % 100 == 0)
