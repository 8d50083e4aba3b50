"""Near-duplicate embeddings: exact threshold pairs by dual traversal of cover trees.

Vectors on the unit sphere are linked from a cosine threshold, that is within a distance t. A cover tree
holds nested levels of centres whose radii halve; two nodes hold no link if their centres are farther
apart than both covering radii plus t. A small tree over a sample splits the vectors into cells, cells
that may hold links meet in tasks, and each task traverses its own two trees.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecraft.llm.components import components, merge_labels
from scorecraft.llm.tables import Scratch, numbered
from scorecraft.llm.vectors import cosine, matrix, unit, usable

LEAF = 64
FAN_OUT = 32


def net(rows: np.ndarray, radius: float, most: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Centres more than `radius` apart that cover all rows, and each row's nearest; None beyond `most` centres."""
    chosen, near, owner = [0], rows @ rows[0], np.zeros(len(rows), np.int64)
    least = 1 - radius * radius / 2
    while near.min() < least:
        if len(chosen) == most:
            return None
        chosen.append(int(near.argmin()))
        own = rows @ rows[chosen[-1]]
        owner[own > near] = len(chosen) - 1
        near = np.maximum(near, own)
    return np.array(chosen), owner


class Node:
    """A centre, its covering radius, the rows below it and its children at half the radius."""

    def __init__(self, rows: np.ndarray, members: np.ndarray, centre: int, level: float = 2.0):
        self.members, self.centre, self.children = members, rows[centre], []
        self.radius = math.sqrt(max(0.0, 2 - 2 * float((rows[members] @ self.centre).min()))) + 1e-9
        level = min(level, self.radius) / 2
        found = net(rows[members], level, FAN_OUT) if len(members) > LEAF and level > 1e-6 else None
        if found and len(found[0]) > 1:
            self.children = [Node(rows, members[found[1] == i], members[c], level) for i, c in enumerate(found[0])]


def leaf_pairs(a: Node, b: Node, reach: float):
    """Pairs of leaves that may hold rows within `reach`; of one tree with itself, each pair once."""
    todo = [(a, b)]
    while todo:
        x, y = todo.pop()
        if x is not y and math.sqrt(max(0.0, 2 - 2 * float(x.centre @ y.centre))) > x.radius + y.radius + reach:
            continue
        if not x.children and not y.children:
            yield x.members, y.members, x is y
        elif x is y:
            todo += [(c, d) for i, c in enumerate(x.children) for d in x.children[i:]]
        elif x.children and (not y.children or x.radius >= y.radius):
            todo += [(c, y) for c in x.children]
        else:
            todo += [(x, c) for c in y.children]


def block_links(rows: np.ndarray, split: int, least: float, step: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """Links of each row and group labels; with 0 < split < len(rows), only links between both parts."""
    units, count, labels = unit(rows), np.zeros(len(rows), np.int64), np.arange(len(rows))
    cross = 0 < split < len(rows)
    first = Node(units, np.arange(split if cross else len(rows)), 0)
    second = Node(units, np.arange(split, len(rows)), split) if cross else first
    for x, y, same in leaf_pairs(first, second, math.sqrt(2 - 2 * least) + 1e-9):
        for i in range(0, len(x), step):
            near = units[x[i:i + step]] @ units[y].T
            p, q = np.nonzero(near >= least - 1e-12)
            left, right = x[i:i + step][p], y[q]
            keep = (left < right) if same else np.ones(len(left), bool)
            edge = keep & (near[p, q] < least + 1e-12)
            keep[edge] = cosine(rows[left[edge]], rows[right[edge]]) >= least
            left, right = left[keep], right[keep]
            count += np.bincount(left, minlength=len(rows)) + np.bincount(right, minlength=len(rows))
            labels = merge_labels(labels, left, right)
    return count, labels


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98, block: int = 4096, max_cells: int = 256, max_sample: int = 20_000) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row of `vectors` (vec_id, embedding, label).

    Two rows link if their labels are equal and not null and their cosine is at least `least`.
    component_id is the smallest vec_id reachable; kept says whether it is the row's own. Vectors that
    are null, zero or hold null or non-finite components link with nothing. Repeated rows count each.

    The sample only places cell centres; covering radii are measured over all vectors. Large cells are
    dealt into blocks, and every task holds two blocks. Links are counted where they are found, so a
    group of m copies gives m counts and at most m - 1 links per task, not m * m.
    """
    scratch = Scratch(vectors.sparkSession, "covertree")
    rows = scratch.save(numbered(vectors.select(F.col("vec_id").cast("long"), F.col("label"), F.when(usable(), F.col("embedding").cast("array<double>")).alias("v")), "row"))
    live = rows.where("v is not null and label is not null")
    n = live.count()
    most = live.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    picked = F.pmod(F.xxhash64("row"), F.lit(1 << 20)) < math.ceil((1 << 20) * min(1.0, max_sample / max(n, 1)))
    cells, wanted = np.zeros((0, 0)), min(max_cells, math.ceil(most / block))
    if wanted > 1:
        sample, level = unit(matrix(live.where(picked).select("v").toArrow()["v"])), 2.0
        cells = sample[:1]
        while level > 0.05 and (found := net(sample, level, wanted)):
            cells, level = sample[found[0]], level / 2

    def place(batches):
        for b in batches:
            near = unit(matrix(b.column(1))) @ cells.T if len(cells) else np.ones((b.num_rows, 1))
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(2), b.column(1), pa.array(near.argmax(1).astype(np.int32)), pa.array(near.max(1))],
                                             ["row", "label", "v", "cell", "near"])
    kind = vectors.schema["label"].dataType.simpleString()
    placed = scratch.save(live.select("row", "v", "label").mapInArrow(place, f"row long, label {kind}, v array<double>, cell int, near double"))
    reach = math.sqrt(2 - 2 * least)
    radius = {r["cell"]: math.sqrt(max(0.0, 2 - 2 * r["near"])) for r in placed.groupBy("cell").agg(F.min("near").alias("near")).collect()}
    meeting = [(i, j) for i in radius for j in radius if i == j or math.sqrt(max(0.0, 2 - 2 * float(cells[i] @ cells[j]))) <= radius[i] + radius[j] + reach + 1e-9]

    # Every two blocks of one label whose cells may hold links meet in one group.
    sizes = scratch.save(placed.groupBy("label", "cell").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")))
    cell_pairs = F.broadcast(vectors.sparkSession.createDataFrame(meeting, "cell int, other int"))
    others = sizes.select("label", F.col("cell").alias("other"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other_part"))
    partners = sizes.join(cell_pairs, "cell").join(others, ["label", "other"]).groupBy("label", "cell", "blocks").agg(
        F.collect_list(F.struct(F.col("other").alias("cell"), F.col("other_part").alias("part"))).alias("partners"))
    own = F.struct("cell", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int").alias("part"))
    sent = placed.join(partners, ["label", "cell"]).withColumn("own", own).select("row", "label", "v", "own", F.explode("partners").alias("partner")).select(
        "row", "label", "v", F.least("own", "partner").alias("low"), F.greatest("own", "partner").alias("high"), (F.col("own") <= F.col("partner")).cast("int").alias("first"))

    def meet(group: pa.Table) -> pa.Table:
        group = group.sort_by([("first", "descending"), ("row", "ascending")])
        one, ids = group["low"][0] == group["high"][0], group["row"].to_numpy()
        split = int(np.count_nonzero(group["first"].to_numpy()))
        if not one and split in (0, len(ids)):
            count, labels = np.zeros(0, np.int64), np.zeros(0, np.int64)
        else:
            count, labels = block_links(matrix(group["v"]), 0 if one else split, least)
        at = np.flatnonzero(count)
        return pa.table({"row": ids[at], "n": count[at], "root": ids[labels[at]]})
    found = scratch.save(sent.groupBy("label", "low", "high").applyInArrow(meet, "row long, n long, root long"))
    groups = components(found.select(F.col("row").alias("a"), F.col("root").alias("b")), scratch)
    linked = rows.select("row", "vec_id").join(found.groupBy("row").agg(F.sum("n").alias("n_links")), "row", "left").join(
        groups.withColumnRenamed("node", "row"), "row", "left").withColumn("component", F.coalesce("component", "row"))
    linked = scratch.save(linked)
    lowest = linked.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return linked.join(lowest, "component").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id",
                                                   F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept"))
