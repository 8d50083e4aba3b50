"""Approximate nearest neighbours with a hierarchical k-means tree and best-bin-first search.

The tree is fitted on a bounded sample and every vector is filed under its leaf. A query walks the tree
through a priority queue, nearest centre first, which orders all leaves for it. How many leaves are
visited is calibrated: a set of queries is answered exactly over all vectors, and visits widen until
the wanted share of their true neighbours is reached. A query whose leaves hold too few candidates
visits more.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorecraft.llm.tables import Scratch
from scorecraft.llm.vectors import cosine, matrix, unit, usable

ROWS = "leaf int, vec_id long, embedding array<double>"


@dataclass
class Tree:
    """Unit centres of all nodes; the children of an inner node, or the number of a leaf."""

    centres: np.ndarray
    children: list[list[int]]
    leaf: list[int]

    def file(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each unit vector: the nearest child at every level."""
        out, todo = np.zeros(len(rows), np.int32), [(0, np.arange(len(rows)))]
        while todo:
            node, at = todo.pop()
            if not self.children[node]:
                out[at] = self.leaf[node]
            elif len(at):
                best = (rows[at] @ self.centres[self.children[node]].T).argmax(axis=1)
                todo += [(c, at[best == i]) for i, c in enumerate(self.children[node])]
        return out

    def visits(self, query: np.ndarray, count: int, sizes: np.ndarray | None = None, least: int = 0) -> list[int]:
        """The first `count` leaves in best-bin-first order, and more until they hold `least` rows by `sizes`."""
        near = self.centres @ query
        queue, out, held = [(0.0, 0)], [], 0
        while queue and (len(out) < count or held < least):
            node = heapq.heappop(queue)[1]
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(queue, (-near[child], child))
            else:
                out.append(self.leaf[node])
                held += 0 if sizes is None else int(sizes[self.leaf[node]])
        return out


def fit_tree(rows: np.ndarray, leaves: int, branches: int = 8, rounds: int = 8, seed: int = 3) -> Tree:
    """Split unit vectors by k-means on the sphere, largest node first, until there are `leaves` leaves."""
    rng = np.random.default_rng(seed)
    centres, children, members = [rows.mean(0)], [[]], {0: np.arange(len(rows))}
    while len(members) < leaves:
        node = max(members, key=lambda k: len(members[k]))
        own = rows[members[node]]
        k = min(branches, leaves - len(members) + 1, len(own))
        if k < 2:
            break
        middle = own[rng.choice(len(own), k, replace=False)]
        for _ in range(rounds):
            near = (own @ middle.T).argmax(axis=1)
            sums = np.stack([own[near == i].sum(0) if (near == i).any() else middle[i] for i in range(k)])
            middle = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
        near = (own @ middle.T).argmax(axis=1)
        if len(np.unique(near)) < 2:  # copies of one vector
            break
        at = members.pop(node)
        for i in np.unique(near):
            children[node].append(len(centres))
            members[len(centres)] = at[near == i]
            centres.append(middle[i])
            children.append([])
    number = {node: i for i, node in enumerate(sorted(members))}
    return Tree(np.array(centres), children, [number.get(i, -1) for i in range(len(centres))])


def nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int, step: int = 256):
    """(query index, row index, cosine) of the k nearest rows of each query but itself, all ties at the end included."""
    out, units = [], unit(rows)
    for i in range(0, len(queries), step):
        near = unit(queries[i:i + step]) @ units.T
        near[query_ids[i:i + step, None] == ids[None, :]] = -np.inf
        least = np.partition(near, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(near), -2.0)
        q, r = np.nonzero(near >= np.maximum(least, -2.0)[:, None] - 1e-12)
        out.append((q + i, r))
    q, r = (np.concatenate(x) for x in zip(*out))
    score = cosine(queries[q], rows[r])
    order = np.lexsort((ids[r], -score, q))
    q, r, score = q[order], r[order], score[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    return q[place < k], r[place < k], score[place < k]


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(vectors: DataFrame, is_query, k: int = 5, recall: float = 0.95, leaf_rows: int = 512, max_leaves: int = 2048,
           max_sample: int = 20_000, calibration: int = 128, block: int = 4096) -> DataFrame:
    """query_id, rank, vec_id and score (cosine) of the k nearest of `vectors` (vec_id, embedding) found.

    `is_query` is a condition on the rows; every other row is a candidate. The tree is fitted on about
    `max_sample` vectors and has up to `max_leaves` leaves; about `calibration` queries set the number of
    leaves visited. Ties go to the smaller id. Vectors that are null, zero or hold null or non-finite
    components, and rows without an id, take no part; of rows with one id and different vectors each
    is a candidate. No usable vector gives no result.
    """
    scratch = Scratch(vectors.sparkSession, "neighbours")
    clean = vectors.where(usable() & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.coalesce(is_query, F.lit(False)).alias("asked"))
    n, asked = clean.agg(F.count("*"), F.count_if("asked")).first()
    picked = lambda most, of: F.pmod(F.xxhash64("vec_id", F.lit(9)), F.lit(1 << 20)) < math.ceil((1 << 20) * min(1.0, most / max(of, 1)))
    sample = clean.where(picked(max_sample, n)).select("embedding").toArrow()
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree = fit_tree(unit(matrix(sample["embedding"])), max(1, min(max_leaves, n // leaf_rows)))
    leaves = max(tree.leaf) + 1
    tests = clean.where(F.col("asked") & picked(calibration, asked)).select("vec_id", "embedding").toArrow()

    def file(batches):
        for b in batches:
            yield pa.RecordBatch.from_arrays([pa.array(tree.file(unit(matrix(b.column(1))))), b.column(0), b.column(1)], ["leaf", "vec_id", "embedding"])
    filed = scratch.save(clean.select("vec_id", "embedding").mapInArrow(file, ROWS))

    visited = leaves
    if len(tests) and leaves > 1:
        test_ids, test_rows = tests["vec_id"].to_numpy(), matrix(tests["embedding"])

        def exact(batches):
            for b in batches:
                ids = b.column(1).to_numpy()
                q, r, score = nearest(test_ids, test_rows, ids, matrix(b.column(2)), k)
                yield pa.RecordBatch.from_arrays([pa.array(test_ids[q]), pa.array(ids[r]), b.column(0).take(pa.array(r)), pa.array(score)],
                                                 ["query_id", "vec_id", "leaf", "score"])
        truth = _ranked(filed.mapInArrow(exact, "query_id long, vec_id long, leaf int, score double"), k).select("query_id", "leaf").toArrow()
        place = {int(i): {leaf: p for p, leaf in enumerate(tree.visits(x, leaves))} for i, x in zip(test_ids, unit(test_rows))}
        needed = sorted(place[i][leaf] + 1 for i, leaf in zip(truth["query_id"].to_pylist(), truth["leaf"].to_pylist()))
        visited = needed[min(len(needed) - 1, math.ceil(recall * len(needed)))] if needed else leaves

    counts = scratch.save(filed.groupBy("leaf").count())
    sizes, held_rows = np.zeros(leaves, np.int64), counts.toArrow()
    sizes[held_rows["leaf"].to_numpy()] = held_rows["count"].to_numpy()
    # A query is no candidate of its own, nor are other rows with its id.
    copies = scratch.save(clean.groupBy("vec_id").count().where("count > 1"))

    def route(batches):
        for b in batches:
            ways = [tree.visits(x, visited, sizes, k + own) for x, own in zip(unit(matrix(b.column(1))), b.column(2).to_pylist())]
            at = pa.array(np.repeat(np.arange(len(ways)), [len(w) for w in ways]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ways).astype(np.int32)), b.column(0).take(at), b.column(1).take(at)],
                                             ["leaf", "vec_id", "embedding"])
    queries = clean.where("asked").join(copies, "vec_id", "left").select("vec_id", "embedding", F.coalesce("count", F.lit(1))).mapInArrow(route, ROWS)

    # Leaves and their queries are dealt into blocks; every block of queries meets every block of its leaf.
    per_leaf = F.broadcast(counts.select("leaf", F.ceil(F.col("count") / block).cast("int").alias("blocks")))
    query_blocks = math.ceil(asked / block)
    one = lambda of: F.pmod(F.xxhash64("vec_id"), of).cast("int")
    every = lambda of: F.explode(F.sequence(F.lit(0), of - 1))
    held = filed.join(per_leaf, "leaf").withColumn("part", one(F.col("blocks"))).withColumn("turn", every(F.lit(query_blocks))).drop("blocks")
    sent = queries.join(per_leaf, "leaf").withColumn("turn", one(F.lit(query_blocks))).withColumn("part", every(F.col("blocks"))).drop("blocks")

    def meet(asking: pa.Table, rows: pa.Table) -> pa.Table:
        empty = not (len(asking) and len(rows))
        ids, asked_ids = rows["vec_id"].to_numpy(), asking["vec_id"].to_numpy()
        q, r, score = (np.zeros(0, np.int64),) * 2 + (np.zeros(0),) if empty else nearest(asked_ids, matrix(asking["embedding"]), ids, matrix(rows["embedding"]), k)
        return pa.table({"query_id": asked_ids[q], "vec_id": ids[r], "score": score})
    keys = ("leaf", "part", "turn")
    if not asked:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    found = sent.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(meet, "query_id long, vec_id long, score double")
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")
