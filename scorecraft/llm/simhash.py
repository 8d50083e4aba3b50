"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in a few bits.

Fingerprints that differ in at most four bits share at least four of their eight bytes in place. The
inverted index therefore lists fingerprints under sets of three positional bytes, chosen so that any
four matching positions contain one set. Pairs that meet in a list are tallied by shared positional
bytes, those with fewer than the guaranteed matches are dropped, and the rest are verified by their
bit distance.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecraft.llm.components import components, merge_labels
from scorecraft.llm.tables import Scratch, numbered, spare, split
from scorecraft.llm.texts import normal, shingle_hashes

BYTES = 8
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The text's SimHash as a signed 64-bit number: a bit is set if over half the shingles set it.

    Repeated shingles count each time. A text with fewer words than a shingle has one shingle of all
    its words; a text without words, or null, has fingerprint 0.
    """
    hashes = shingle_hashes(normal(text), shingle)
    if not len(hashes):
        return 0
    at = hashes.astype("<u8").view(np.uint8).reshape(-1, BYTES) + np.arange(0, 256 * BYTES, 256)
    ones = np.bincount(at.ravel(), minlength=256 * BYTES).reshape(BYTES, 256) @ _BITS
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def byte_sets(matches: int) -> list[tuple[int, ...]]:
    """Sets of byte positions such that any `matches` positions contain at least one set.

    For four matches the positions stand in three rings; a set is three of one ring, or two of a ring
    and one of the next. Otherwise the sets are all choices of `matches` positions.
    """
    if matches != 4:
        return list(combinations(range(BYTES), matches))
    ring = [0, 0, 0, 1, 1, 1, 2, 2]
    wanted = [{0: 3}, {1: 3}, {0: 2, 1: 1}, {1: 2, 2: 1}, {2: 2, 0: 1}]
    return [s for s in combinations(range(BYTES), 3) if {r: [ring[p] for p in s].count(r) for r in {ring[p] for p in s}} in wanted]


def linked(values: np.ndarray, max_bits: int, step: int = 512) -> np.ndarray:
    """Group labels of distinct fingerprints linked directly or through others of the block."""
    labels = np.arange(len(values))
    for i in range(0, len(values), step):
        differ = values[i:i + step, None] ^ values[None, i:]
        shared = sum(((differ >> np.uint64(8 * p)) & np.uint64(255)) == 0 for p in range(BYTES))
        left, right = np.nonzero(shared >= BYTES - max_bits)
        close = np.bitwise_count(differ[left, right]) <= max_bits
        labels = merge_labels(labels, left[close] + i, right[close] + i)
    return labels


def link_fingerprints(values: DataFrame, scratch: Scratch, max_bits: int = 4, block: int = 2048) -> DataFrame:
    """(node, component) of the distinct fingerprints `fp` that are linked to another one.

    A list of more than `block` fingerprints is dealt into blocks and every two blocks meet in a task
    of their own, so no task holds an unbounded list. A task returns a spanning forest of its links,
    never all pairs of a group.
    """
    masks = [sum(255 << 8 * p for p in s) for s in byte_sets(BYTES - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    lists = values.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in signed])).alias("set", "bytes"))
    sizes = lists.groupBy("set", "bytes").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1")
    dealt = lists.join(sizes, ["set", "bytes"]).withColumn("own", F.pmod(F.xxhash64("fp"), "blocks").cast("int"))
    pairs = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    blocks = pairs.groupBy("set", "bytes", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).agg(
        F.collect_list("fp").alias("fps")).where(F.size("fps") > 1).select("fps")

    def forest(batches):
        for batch in batches:
            a, b = [], []
            for fps in batch.column(0):
                own = np.asarray(fps.values).view(np.uint64)
                labels = linked(own, max_bits)
                at = np.flatnonzero(labels != np.arange(len(own)))
                a.append(own[at])
                b.append(own[labels[at]])
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], ["a", "b"])

    return components(blocks.mapInArrow(forest, "a long, b long"), scratch)


def _with_components(rows: DataFrame, scratch: Scratch, max_bits: int) -> DataFrame:
    """`rows` (fp, ...) with `node`, the smallest fingerprint reachable from fp."""
    found = scratch.save(link_fingerprints(rows.select("fp").distinct(), scratch, max_bits))
    return rows.join(found.withColumnRenamed("node", "fp"), "fp", "left").withColumn("node", F.coalesce("component", "fp")).drop("component")


def fingerprint_column(text, shingle: int):
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())
    of.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(of, "long")(text)


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row of `docs` (doc_id, text).

    component_id is the smallest doc_id reachable over links of at most `max_bits` differing bits,
    null only where no linked row has an id. Null and empty texts have fingerprint 0 and are linked
    like any other; repeated rows each give a row; other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    rows = scratch.save(docs.select("doc_id", fingerprint_column("text", shingle).alias("fp")))
    labelled = scratch.save(_with_components(rows.groupBy("fp").agg(F.min("doc_id").alias("low")), scratch, max_bits))
    lowest = labelled.groupBy("node").agg(F.min("low").alias("component_id"))
    ids = labelled.join(lowest, "node").select("fp", "component_id")
    return rows.join(ids, "fp").select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """`docs` with one row of each group of near-duplicates: the one of smallest doc_id, all columns kept.

    Of repeated rows one stays. Rows without an id stay only where no linked row has one.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    fp, row = spare(docs, "fp", "row")
    rows = scratch.save(numbered(docs, row).withColumn(fp, fingerprint_column("text", shingle)))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id"), F.col(row).alias("row"))).alias("first")
    groups = _with_components(scratch.save(rows.groupBy(F.col(fp).alias("fp")).agg(first)), scratch, max_bits)
    kept = groups.groupBy("node").agg(F.min("first").alias("first")).select(F.col("first.row").alias(row))
    dropped = scratch.save(rows.select(row).join(kept, row, "left_anti"))
    unsure, rest = split(rows, row, dropped)
    return rest.unionByName(unsure.join(dropped, row, "left_anti")).select(*[F.col(f"`{c}`") for c in docs.columns])
