"""Approximate nearest neighbours by largest inner product, with a hierarchical k-means tree.

The tree is fitted on a bounded sample; its leaves are bins for all vectors.  A query
walks it best bin first: a priority queue gives the branch whose centre fits the query
best, until enough leaves are visited.  How many are enough is measured: queries of a
sample are compared with every vector, and visits widen until they find the wanted
share of the true neighbours.

Neighbouring bins form blocks of bounded size, and a block answers each query once for
all its bins; larger bins and queries by the thousand are divided further, so neither meet
in one task.  Exact copies of a vector are searched once, as one vector that keeps
the ids it may contribute, so a vector that holds a third of all rows costs no more than any other.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelkit.llm.storage import written

#: Vectors that the tree is fitted on, at most.
SAMPLE = 40_000
#: Branches of a node.
FAN_OUT = 8
#: Vectors in a leaf, about, and the least number of sample vectors that its centre rests on.
LEAF, LEAF_SAMPLE = 2_000, 32
#: Queries that are compared with every vector to calibrate the visits.
CALIBRATION = 200
#: Vectors and queries on the two sides of a block, about.
BLOCK, QUERY_BLOCK = 20_000, 4_000
_ROUTED = "key long, vector {array}, block long, bins array<long>"


class Tree:
    """A k-means tree: centres, and for each node its children (leaves have none).

    Nodes of more than ``largest`` sample vectors are divided.
    """

    def __init__(self, sample: np.ndarray, largest: int):
        random = np.random.default_rng(5)
        self.centres, self.children, self.leaf = [sample.mean(0)], [[]], []
        open_ = [(0, sample)]
        while open_:
            node, own = open_.pop()
            if len(own) > max(largest, FAN_OUT):
                centres = own[random.choice(len(own), FAN_OUT, replace=False)]
                for _ in range(8):
                    nearest = _nearest(own, centres)
                    centres = np.stack([own[nearest == k].mean(0) if (nearest == k).any() else c for k, c in enumerate(centres)])
                nearest = _nearest(own, centres)
                parts = [k for k in range(FAN_OUT) if (nearest == k).any()]
                if len(parts) > 1:
                    for k in parts:
                        self.children[node].append(len(self.centres))
                        open_.append((len(self.centres), own[nearest == k]))
                        self.centres.append(centres[k])
                        self.children.append([])
        self.centres = np.stack(self.centres)
        self.leaves = np.array([not c for c in self.children])

    def bins(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: at every node the child with the nearest centre."""
        node, inner = np.zeros(len(vectors), np.int64), np.arange(len(vectors))
        while len(inner := inner[~self.leaves[node[inner]]]):
            order = inner[np.argsort(node[inner], kind="stable")]
            for own in np.split(order, np.flatnonzero(np.diff(node[order])) + 1):
                children = np.array(self.children[node[own[0]]])
                node[own] = children[_nearest(vectors[own], self.centres[children])]
        return node

    def visits(self, fits: np.ndarray):
        """The leaves in best-bin-first order, given how well each centre fits the query."""
        queue = [(-fits[0], 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if self.leaves[node]:
                yield node
            for child in self.children[node]:
                heapq.heappush(queue, (-fits[child], child))


def _blocks(tree: Tree, sizes: dict[int, int]) -> dict[int, int]:
    """The block of each bin that holds vectors: neighbours in the tree share one until it is full."""
    blocks, held, open_ = {}, 0, [0]
    while open_:
        node = open_.pop()
        open_ += tree.children[node]
        if node in sizes:
            if not blocks or held + sizes[node] > BLOCK:
                block, held = node, 0
            blocks[node], held = block, held + sizes[node]
    return blocks


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ centres.T - (centres**2).sum(1) / 2, axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a column, all of one length, in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _best(queries: np.ndarray, vectors: np.ndarray, keys: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, vector, score) of the ``k`` best of ``vectors`` for each query; ties go to smaller keys."""
    rough = queries @ vectors.T
    if rough.shape[1] > k:
        least = np.partition(rough, -k, axis=1)[:, -k]
        # Sums in another order differ in their last digits, so near ties stay in.
        query, vector = np.nonzero(rough >= (least - 1e-9 * (1 + np.abs(least)))[:, None])
    else:
        query, vector = (x.ravel() for x in np.indices(rough.shape))
    score = np.einsum("ij,ij->i", queries[query], vectors[vector])
    order = np.lexsort((keys[vector], -score, query))
    query, vector, score = query[order], vector[order], score[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[kept], vector[kept], score[kept]


def _top(rows: DataFrame, by: str, tie: str, k: int) -> DataFrame:
    """The ``k`` rows of largest score per ``by``, numbered in ``place``; each task first drops what others beat."""
    order = Window.partitionBy(by).orderBy(F.col("score").desc(), tie)
    return rows.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k)


def _binned(tree: Tree):
    def run(batches):
        for batch in batches:
            bins = tree.bins(_matrix(batch.column("vector"))) if batch.num_rows else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(bins, pa.int64())], [*batch.schema.names, "bin"])

    return run


def _calibrated(keys: np.ndarray, queries: np.ndarray, k: int):
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                own = batch.column("key").to_numpy()
                query, vector, score = _best(queries, _matrix(batch.column("vector")), own, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[query]), pa.array(own[vector]), pa.array(score), batch.column("bin").take(pa.array(vector))], ["query", "key", "score", "bin"]
                )

    return run


def _routed(tree: Tree, visits: int, sizes: dict[int, int], blocks: dict[int, int], k: int):
    """For each query and block the bins it visits: the first ``visits``, and more until they hold ``k`` vectors."""

    def run(batches):
        for batch in batches:
            owner, routes = [], []
            fits = _matrix(batch.column("vector")) @ tree.centres.T if batch.num_rows else []
            for at, own in enumerate(fits):
                seen, bins = 0, {}
                for number, leaf in enumerate(tree.visits(own)):
                    if number >= visits and seen >= k:
                        break
                    if leaf in sizes:
                        seen += sizes[leaf]
                        bins.setdefault(blocks[leaf], []).append(leaf)
                owner += [at] * len(bins)
                routes += bins.items()
            rows = pa.array(owner, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(rows), batch.column("vector").take(rows), pa.array([b for b, _ in routes], pa.int64()), pa.array([x for _, x in routes], pa.list_(pa.int64()))],
                ["key", "vector", "block", "bins"],
            )

    return run


def _compared(k: int):
    """The ``k`` best vectors of a block for each query, among the bins that the query visits."""

    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        asked, own, bins = queries.column("key").to_numpy(), vectors.column("key").to_numpy(), vectors.column("bin").to_numpy()
        parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(asked) and len(own):
            left, right = (_matrix(t.column("vector").combine_chunks()) for t in (queries, vectors))
            visited = queries.column("bins").combine_chunks()
            visitor, visited = np.repeat(np.arange(len(asked)), visited.value_lengths().to_numpy()), visited.flatten().to_numpy()
            for one in np.unique(bins):
                inside, visitors = np.flatnonzero(bins == one), visitor[visited == one]
                for a in range(0, len(visitors), 256):
                    some = visitors[a : a + 256]
                    query, vector, score = _best(left[some], right[inside], own[inside], k)
                    parts.append((some[query], own[inside][vector], score))
        query, key, score = (np.concatenate(c) for c in zip(*parts))
        order = np.lexsort((key, -score, query))
        query, key, score = query[order], key[order], score[order]
        kept = np.arange(len(query)) - np.searchsorted(query, query) < k
        return pa.table({"query": asked[query[kept]], "key": key[kept], "score": score[kept]})

    return run


def _visits_needed(tree: Tree, queries: dict[int, np.ndarray], truth: list, recall: float) -> int:
    """The fewest leaf visits that find the share ``recall`` of the true neighbours."""
    order = {}
    for key, vector in queries.items():
        order[key] = {leaf: number for number, leaf in enumerate(tree.visits(tree.centres @ vector), 1)}
    needed = sorted(order[r["query"]][r["bin"]] for r in truth)
    return needed[min(len(needed), math.ceil(recall * len(needed))) - 1] if needed else 1


def nearest_vectors(
    vectors: DataFrame, asked: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 20, recall: float = 0.96,
) -> DataFrame:
    """The ``k`` nearest other rows of each row for which ``asked`` holds: ``(query_id, rank, <id_col>, score)``.

    Nearness is the inner product in double precision, ties go to smaller ids, and a
    query is never its own neighbour.  Rows take no part, neither as queries nor as
    neighbours, when their id is null or their vector is null, all zero, holds a null or
    non-finite component, or differs in length from most vectors.  A repeated id is
    several rows with the same id.  Fewer than ``k`` other rows are all returned.  The
    tree is fitted on at most ``SAMPLE`` vectors, chosen by a hash of their ids; all
    vectors are indexed.
    """
    single = vectors.schema[vector_col].dataType == T.ArrayType(T.FloatType())
    array = "array<float>" if single else "array<double>"
    vector = F.col(vector_col).cast(array)
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), F.coalesce(asked, F.lit(False)).alias("asked")).filter(F.col("id").isNotNull() & sound)
    usual = rows.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "length").first()
    spark = vectors.sparkSession
    if usual is None:
        return spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    rows = rows.filter(F.size("vector") == usual["length"]).withColumn("same", F.concat(F.hex(F.xxhash64("vector")), F.hex(F.xxhash64(F.lit(1), "vector"))))

    # Equal vectors are one: the smallest id is its key, and k + 1 ids are all it can contribute.
    once = rows.groupBy("same").agg(F.min("id").alias("key"), F.max("asked").alias("asked"), F.any_value("vector").alias("vector"))
    distinct = written(once, "vectors")
    by_id = Window.partitionBy("same").orderBy("id")
    copies = rows.select("same", "id").withColumn("place", F.row_number().over(by_id)).filter(F.col("place") <= k + 1)
    ids = copies.join(distinct.select("same", "key"), "same").select("key", "id")

    total = distinct.count()
    part = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < int(min(1, 0.95 * SAMPLE / total) * (1 << 30))
    sample = np.array([r[0] for r in distinct.filter(part).select("vector").limit(SAMPLE).collect()] or [distinct.first()["vector"]], np.float64)
    tree = Tree(sample, max(LEAF_SAMPLE, LEAF * len(sample) // total))
    schema = f"key long, vector {array}, asked boolean, bin long"
    index = written(distinct.select("key", "vector", "asked").mapInArrow(_binned(tree), schema), "bins")
    sizes = {r["bin"]: r["n"] for r in index.groupBy("bin").agg(F.count("*").alias("n")).collect()}

    queries = index.filter("asked").select("key", "vector")
    trial = {r["key"]: np.array(r["vector"]) for r in queries.orderBy(F.xxhash64("key")).limit(CALIBRATION).collect()}
    if not trial:
        return spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    compared = index.select("key", "vector", "bin").mapInArrow(
        _calibrated(np.array(list(trial)), np.stack(list(trial.values())), k + 1), "query long, key long, score double, bin long")
    truth = _top(compared, "query", "key", k + 1).select("query", "bin").collect()
    visits = _visits_needed(tree, trial, truth, recall)

    blocks = _blocks(tree, sizes)
    routed = written(queries.mapInArrow(_routed(tree, visits, sizes, blocks, k + 1), _ROUTED.format(array=array)), "visits")
    parts: dict[int, int] = {}
    for leaf, block in blocks.items():
        parts[block] = parts.get(block, 0) + sizes[leaf]
    known = spark.createDataFrame([(leaf, block, -(-parts[block] // BLOCK)) for leaf, block in blocks.items()], "bin long, block long, columns long")
    busy = routed.groupBy("block").agg(F.ceil(F.count("*") / QUERY_BLOCK).alias("rows"))
    bins = known.join(busy, "block")  # a row for each leaf of the tree
    place = F.xxhash64("key")
    left = routed.join(F.broadcast(bins.select("block", "columns", "rows").distinct()), "block").select(
        "block", "key", "vector", "bins", F.pmod(place, "rows").alias("row"), F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("column"))
    right = index.join(F.broadcast(bins), "bin").select(
        "block", "key", "vector", "bin", F.pmod(place, "columns").alias("column"), F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("row"))
    part = ["block", "row", "column"]
    near = left.groupBy(*part).cogroup(right.groupBy(*part)).applyInArrow(_compared(k + 1), "query long, key long, score double")
    found = _top(near, "query", "key", k + 1).drop("place").join(ids, "key").select("query", "id", "score")
    best = written(_top(found, "query", "id", k + 1).drop("place"), "neighbours")

    of = rows.filter("asked").select("same", F.col("id").alias("query_id")).join(distinct.select("same", F.col("key").alias("query")), "same")
    others = of.join(best, "query").filter("id <> query_id")
    return _top(others, "query_id", "id", k).select("query_id", F.col("place").alias("rank"), F.col("id").alias(id_col), "score")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding, searched among all of them."""
    return nearest_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
