"""Passages that repeat across documents, exact or fuzzy, found by collinear chaining.

Every document gives two evenly spread sets of word runs as seeds: short ones, which survive between
changed words, and long ones, which span nearly a whole passage. A seed's first document in id order is
its origin, and every other document matches that origin only, so a passage shared by a million
documents gives a million matches, not their square. The first document with a long seed holds the
passage itself, also where others before it hold parts. The matches of a document with one origin are
chained in the order of both texts with gap costs, and the words around each chain are aligned.
"""

from __future__ import annotations

from bisect import bisect_right
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecraft.llm.tables import Scratch, spare, split
from scorecraft.llm.texts import LOWER

SEED_WORDS = 5
WINDOW = 4
LONG_WINDOW = 6
REACH = 20
MARGIN = 125
MAX_SHIFT = 8
LEAST_SPAN = 8
CUT = 64
#: An odd factor and its inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)
#: A number for each byte, the same for both cases of A-Z; and which bytes are white space.
LETTERS = np.array([xxhash.xxh64_intdigest(bytes([b])) for b in LOWER], np.uint64)
SPACE = np.isin(np.arange(256), (32, 9, 10, 11, 12, 13))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(LOWER).split()


@cache
def powers(n: int) -> np.ndarray:
    """Powers of BASE and, in the second row, of its inverse."""
    factors = np.array([[BASE], [UNBASE]], np.uint64).repeat(n, axis=1)
    factors[:, :1] = 1
    return np.cumprod(factors, axis=1, dtype=np.uint64)


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run of `values` from start to end: a polynomial in the values, taken from running sums."""
    up, down = powers(1 << max(len(values), 1 << 16).bit_length())
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * up[:len(values)], dtype=np.uint64)))
    run = (sums[ends] - sums[starts]) * down[starts]
    run = (run ^ run >> np.uint64(32)) * np.uint64(BASE)
    return run ^ run >> np.uint64(29)


def word_hashes(texts: pa.Array, block: int = 1 << 19) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of all texts in a row, and how many words each text has.

    Bytes are hashed in blocks, which bounds memory for texts of any length.
    """
    texts = pa.array([], pa.large_binary()) if not len(texts) else texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data and bounds[-1] > bounds[0] else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    inside = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.append(False, inside[:-1])))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.append(inside[1:], False))) + 1
    out, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        k = max(i + 1, int(np.searchsorted(ends, starts[i] + block)))
        out[i:k] = run_hashes(LETTERS[data[starts[i]:ends[k - 1]]], starts[i:k] - starts[i], ends[i:k] - starts[i])
        i = k
    return out, np.diff(np.searchsorted(starts, bounds))


def minimizers(hashes: np.ndarray, valid: np.ndarray, window: int, blocks: np.ndarray) -> np.ndarray:
    """Positions of hashes that are the smallest of some `window` neighbours, all of them valid.

    Two texts that share a run of window + k - 1 words share one of these. Of equal ones in a row, as a
    repeated word gives them, the first in each of the `blocks` is kept.
    """
    n = len(hashes) - window + 1
    if n < 1:
        return np.zeros(0, np.int64)
    low, whole = hashes[:n].copy(), valid[:n].copy()
    for i in range(1, window):
        np.minimum(low, hashes[i:n + i], out=low)
        whole &= valid[i:n + i]
    low[~whole] = 0
    most = np.zeros(len(hashes), np.uint64)
    for i in range(window):
        np.maximum(most[i:n + i], low, out=most[i:n + i])
    at = np.flatnonzero((hashes == most) & valid)
    return at[np.append(True, (np.diff(hashes[at]) != 0) | (np.diff(blocks[at]) != 0))] if len(at) else at


def runs(own: np.ndarray, ref: np.ndarray, size: np.ndarray) -> list[tuple[int, int, int]]:
    """Matches of `size` words merged along equal shifts: (start, end, start in the origin), sorted by start.

    A place of the origin that matches again and again, as in periodic text, counts once in 64 words.
    """
    once = np.unique(np.stack((ref, own // 64, size)), axis=1, return_index=True)[1]
    own, ref, size = own[once], ref[once], size[once]
    order = np.lexsort((own, own - ref))
    own, ref, size = own[order], ref[order], size[order]
    fresh = np.flatnonzero(np.append(True, (np.diff(own - ref) != 0) | (np.diff(own) > REACH)))
    return sorted(zip(own[fresh].tolist(), np.maximum.reduceat(own + size, fresh).tolist(), ref[fresh].tolist()))


def chains(parts: list[tuple[int, int, int]], gap_cost: float = 0.1) -> list[list[tuple[int, int, int]]]:
    """Ordered, non-overlapping runs of highest total length less gap costs.

    A Fenwick tree over end positions in the origin holds the best chain that ends up to each; the gap
    cost is linear in both texts, so it splits into a part of the predecessor and one of the successor.
    """
    ends = sorted(r + e - s for s, e, r in parts)
    tree: list[tuple[float, int]] = [(-1.0, -1)] * (len(ends) + 1)
    score, before = [0.0] * len(parts), [-1] * len(parts)
    by_end, done = sorted(range(len(parts)), key=lambda i: parts[i][1]), 0
    for i, (start, end, ref) in enumerate(parts):
        while done < len(parts) and parts[by_end[done]][1] <= start:
            j = by_end[done]
            s, e, r = parts[j]
            entry = (score[j] + gap_cost * (e + r + e - s), j)
            k = bisect_right(ends, r + e - s)
            while k < len(tree):
                tree[k] = max(tree[k], entry)
                k += k & -k
            done += 1
        best, k = (-1.0, -1), bisect_right(ends, ref)
        while k:
            best = max(best, tree[k])
            k -= k & -k
        gain = best[0] - gap_cost * (start + ref)
        score[i] = end - start + max(gain, 0.0)
        before[i] = best[1] if gain > 0 else -1
    found, used = [], set()
    for i in sorted(range(len(parts)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(parts[i])
            i = before[i]
        if chain:
            found.append(chain[::-1])
    return found


def extend(a: np.ndarray, b: np.ndarray, i: int, j: int) -> tuple[int, int, int]:
    """Align words of `a` from i with `b` from j as far as they agree: the ends, and how many agree.

    After a difference the texts go on at the next equal word in step, or out of step where three words
    agree, at most eight words on. The end is where equal words exceed the others by most.
    """
    equal, score, best, end = 0, 0, 0, (i, j, 0)
    while i < len(a) and j < len(b) and score >= best - 2 * MAX_SHIFT:
        n = min(len(a) - i, len(b) - j)
        differ = np.flatnonzero(a[i:i + n] != b[j:j + n])
        run = int(differ[0]) if len(differ) else n
        equal, score, i, j = equal + run, score + run, i + run, j + run
        if run and score >= best:
            best, end = score, (i, j, equal)
        same = np.flatnonzero(a[i:i + MAX_SHIFT + 1][:n - run] == b[j:j + MAX_SHIFT + 1][:n - run])
        step = next(((x, y) for total in range(1, 2 * MAX_SHIFT + 1) for x in range(max(0, total - MAX_SHIFT), min(total, MAX_SHIFT) + 1)
                     for y in (total - x,) if i + x + 3 <= len(a) and j + y + 3 <= len(b)
                     and np.array_equal(a[i + x:i + x + 3], b[j + y:j + y + 3])), None)
        if len(same) and (step is None or same[0] <= min(step)):
            step = (int(same[0]),) * 2
        if step is None:
            break
        i, j, score = i + step[0], j + step[1], score - max(step)
    return end


def align(a: np.ndarray, b: np.ndarray, anchors: list[tuple[int, int]], min_words: int, similarity: float) -> list[tuple]:
    """Passages (start, end, start in b, end in b, share of equal words) through the anchors of a chain."""
    found: list[list[int]] = []
    for i, j in anchors:
        if found and i < found[-1][1]:
            continue
        ahead = extend(a, b, i, j)
        back = extend(a[:i][::-1], b[:j][::-1], 0, 0)
        part = [i - back[0], ahead[0], j - back[1], ahead[1], ahead[2] + back[2]]
        if found and part[0] <= found[-1][1] + MAX_SHIFT and found[-1][3] <= part[3] and part[2] <= found[-1][3] + MAX_SHIFT:
            last = found[-1]
            overlap = max(0, last[1] - part[0])
            found[-1] = [min(last[0], part[0]), max(last[1], part[1]), min(last[2], part[2]), max(last[3], part[3]), last[4] + max(0, part[4] - overlap)]
        else:
            found.append(part)
    share = lambda p: min(1.0, p[4] / max(p[1] - p[0], p[3] - p[2], 1))
    return [(*p[:4], share(p)) for p in found if p[1] - p[0] >= min_words and share(p) >= similarity]


def _digest(docs: DataFrame):
    return F.xxhash64("doc_id", "text")


def seeds_of(texts: pa.Array, long_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seeds of all texts, the text each is from, and its place there in words; odd seeds are long."""
    words, sizes = word_hashes(texts)
    last = np.cumsum(sizes)
    text, out = np.repeat(np.arange(len(sizes)), sizes), []
    place = np.arange(len(words)) - (last - sizes)[text]
    blocks = (text << 32) + place // 64
    for size, window, odd in ((SEED_WORDS, WINDOW, 0), (long_words, LONG_WINDOW, 1)):
        starts = np.arange(max(0, len(words) - size + 1))
        hashes = run_hashes(words, starts, starts + size)
        at = minimizers(hashes, starts + size <= last[text[:len(starts)]], window, blocks)
        out.append((hashes[at] & ~np.uint64(1) | np.uint64(odd), at))
    seeds, at = (np.concatenate(x) for x in zip(*out))
    return seeds.view(np.int64), text[at], place[at]


def slices(batch: pa.RecordBatch, column: str, size: int = 1 << 20):
    """A batch in runs of rows whose texts have about `size` bytes together."""
    total = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False))
    bounds = np.unique(np.concatenate(([0], np.flatnonzero(np.diff(total // size)) + 1, [batch.num_rows])))
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        yield batch.slice(start, end - start)


def _repeated_seeds(docs: DataFrame, min_words: int) -> DataFrame:
    """Seeds that occur more than once. Only their hashes are shuffled."""
    long_words = _long_words(min_words)

    def of(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([pa.array(seeds_of(part.column(0), long_words)[0])], ["seed"])
    return docs.select("text").mapInArrow(of, "seed long").groupBy("seed").count().where("count > 1").select("seed")


def _seeds(docs: DataFrame, min_words: int) -> DataFrame:
    """Seeds of every document with their places."""
    long_words = _long_words(min_words)

    def of(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                seeds, row, at = seeds_of(part.column("text"), long_words)
                yield pa.RecordBatch.from_arrays([pa.array(seeds), part.column("doc_id").take(pa.array(row)), part.column("digest").take(pa.array(row)),
                                                  pa.array(at.astype(np.int32))], ["seed", "doc_id", "digest", "at"])
    return docs.select(F.col("doc_id").cast("long"), _digest(docs).alias("digest"), "text").mapInArrow(
        of, "seed long, doc_id long, digest long, at int")


def _long_words(min_words: int) -> int:
    """Words of a long seed: every run of `min_words` words holds one."""
    return max(SEED_WORDS, min_words - LONG_WINDOW + 1)


def _chained(matches: DataFrame, min_words: int) -> DataFrame:
    """One row for each chain of a document: its origin and the anchors."""
    def of(batches):
        for batch in batches:
            matches = batch.column(2).flatten()
            origin, own, ref, size = (matches.field(k).to_numpy() for k in ("digest", "own", "at", "size"))
            ends = np.cumsum(batch.column(2).value_lengths().to_numpy(zero_copy_only=False))
            for row, (start, end) in enumerate(zip([0, *ends[:-1]], ends)):
                order, out = start + np.argsort(origin[start:end], kind="stable"), []
                for same in np.split(order, np.flatnonzero(np.diff(origin[order])) + 1):
                    for chain in chains(runs(own[same], ref[same], size[same])) if len(same) > 1 or size[same[0]] > SEED_WORDS else ():
                        if chain[-1][1] - chain[0][0] >= LEAST_SPAN:
                            out.append({"doc_id": batch.column(0)[row].as_py(), "digest": batch.column(1)[row].as_py(),
                                        "origin_id": matches.field("doc_id")[int(same[0])].as_py(), "origin": int(origin[same[0]]),
                                        "anchors": [{"a": s, "b": r} for s, _, r in chain], "a_end": chain[-1][1],
                                        "b_end": chain[-1][2] + chain[-1][1] - chain[-1][0]})
                if out:
                    yield pa.RecordBatch.from_pylist(out, schema)
    schema = pa.schema([("doc_id", pa.int64()), ("digest", pa.int64()), ("origin_id", pa.int64()), ("origin", pa.int64()),
                        ("anchors", pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())]))), ("a_end", pa.int32()), ("b_end", pa.int32())])
    return matches.mapInArrow(of, "doc_id long, digest long, origin_id long, origin long, anchors array<struct<a:int,b:int>>, a_end int, b_end int")


def repeated_passages(docs: DataFrame, min_words: int = 50, similarity: float = 0.8, scratch: Scratch | None = None) -> DataFrame:
    """Passages of `docs` (doc_id, text) that an earlier document has too, in word positions.

    Columns: doc_id, digest (of the row's id and text), start, end, origin_id, origin_start,
    origin_end, similarity (share of equal words). A document is earlier by its id, null ids first. Passages have at
    least `min_words` words; words are compared in lower case. Repeats within one document and repeated
    rows (same id and text) do not count. Null and empty texts have no passages.
    """
    scratch = scratch or Scratch(docs.sparkSession, "passages")
    # Most seeds occur once. They are counted first, then made again and dropped where they are made.
    repeated = scratch.save(_repeated_seeds(docs, min_words))
    seeds = scratch.save(split(_seeds(docs, min_words), "seed", repeated)[0])
    # Written out, so that Spark can split a seed that very many documents have when it joins.
    first = scratch.save(seeds.groupBy("seed").agg(F.min(F.struct("doc_id", "digest", "at")).alias("first"), F.min("digest").alias("low"), F.max("digest").alias("high"))
                         .where("low <> high").select("seed", "first"))
    size = F.when(F.col("seed") % 2 == 0, SEED_WORDS).otherwise(_long_words(min_words))
    matches = split(seeds, "seed", first)[0].join(first, "seed").where("digest <> first.digest").groupBy("doc_id", "digest").agg(
        F.collect_set(F.struct("first.doc_id", "first.digest", "first.at", F.col("at").alias("own"), size.alias("size"))).alias("matches"))
    found = scratch.save(_chained(matches, min_words).withColumn("chain", F.monotonically_increasing_id()))
    scratch.drop(seeds)

    # The words around each chain. A text is split once for all its chains, and chains of nearly the same place share a cut.
    start = lambda side: F.greatest(F.lit(0), F.col("anchors")[0][side] - MARGIN)
    place = lambda i, digest, side: F.struct(F.lit(i).alias("side"), F.col(digest).alias("digest"), F.floor(start(side) / CUT).cast("int").alias("from"),
                                             F.ceil((F.col(f"{side}_end") + MARGIN) / CUT).cast("int").alias("to"))
    wanted = scratch.save(found.select("chain", F.explode(F.array(place(0, "digest", "a"), place(1, "origin", "b"))).alias("x")).select("chain", "x.*"))
    needed = scratch.save(wanted.groupBy("digest").agg(F.collect_set(F.struct("from", "to")).alias("places")))

    def cut(texts: pa.Array, all_places: pa.Array) -> pa.Array:
        out = []
        for text, places in zip(texts, all_places):
            words = words_of(text.as_py())
            out.append([{**p, "words": b" ".join(words[p["from"] * CUT:p["to"] * CUT])} for p in places.as_py()])
        return pa.array(out, pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32()), ("words", pa.binary())])))
    texts = split(docs.select(_digest(docs).alias("digest"), "text"), "digest", needed)[0].groupBy("digest").agg(F.first("text").alias("text"))
    pieces = texts.join(needed, "digest").select("digest", F.explode(F.arrow_udf(cut, "array<struct<from:int,to:int,words:binary>>")("text", "places")).alias("x"))
    cuts = wanted.join(pieces.select("digest", "x.*"), ["digest", "from", "to"])
    sides = cuts.groupBy("chain").agg(*[F.max(F.when(F.col("side") == i, F.col("words"))).alias(n) for i, n in ((0, "own"), (1, "ref"))])

    def verify(batches):
        for batch in batches:
            out = []
            sides = []
            for name in ("own", "ref"):
                hashes, sizes = word_hashes(batch.column(name))
                sides.append(np.split(hashes, np.cumsum(sizes)[:-1]))
            for row, a, b in zip(batch.select(["doc_id", "digest", "origin_id", "anchors"]).to_pylist(), *sides):
                at_a, at_b = (max(0, row["anchors"][0][k] - MARGIN) // CUT * CUT for k in ("a", "b"))
                for s, e, rs, re, share in align(a, b, [(x["a"] - at_a, x["b"] - at_b) for x in row["anchors"]], min_words, similarity):
                    out.append({"doc_id": row["doc_id"], "digest": row["digest"], "start": s + at_a, "end": e + at_a, "origin_id": row["origin_id"],
                                "origin_start": rs + at_b, "origin_end": re + at_b, "similarity": share})
            if out:
                yield pa.RecordBatch.from_pylist(out, schema)
    schema = pa.schema([(n, pa.int64()) for n in ("doc_id", "digest")] + [(n, pa.int32()) for n in ("start", "end")]
                       + [("origin_id", pa.int64()), ("origin_start", pa.int32()), ("origin_end", pa.int32()), ("similarity", pa.float64())])
    return found.select("chain", "doc_id", "digest", "origin_id", "anchors").join(sides, "chain").mapInArrow(
        verify, "doc_id long, digest long, start int, end int, origin_id long, origin_start int, origin_end int, similarity double").distinct()


def without(text: str | None, spans) -> str | None:
    """The text without the words of the spans (start, end); white space between kept words stays."""
    data = (text or "").encode()
    space = np.isin(np.frombuffer(data, np.uint8), (32, 9, 10, 11, 12, 13))
    starts = np.flatnonzero(~space & np.append(True, space[:-1])) if data else np.zeros(0, np.int64)
    bounds, out, at = np.append(starts, len(data)), [], 0
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        begin, stop = int(bounds[min(start, len(starts))]), int(bounds[min(end, len(starts))])
        if begin > at:
            out.append(data[at:begin])
        at = max(at, stop)
    return b"".join([*out, data[at:]]).decode()


def remove_repeats(docs: DataFrame, min_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """`docs` without the passages that an earlier document has; n_chars follows where it exists.

    The first document keeps its passage. A document of which no word is left goes; one that had no
    words stays. Documents without repeats are returned unchanged, with all columns.
    """
    scratch = Scratch(docs.sparkSession, "passages")
    digest, spans = spare(docs, "digest", "spans")
    found = scratch.save(repeated_passages(docs, min_words, similarity, scratch).groupBy(F.col("digest").alias(digest)).agg(
        F.collect_set(F.struct("start", "end")).alias(spans)))

    def cut(texts: pa.Array, all_spans: pa.Array) -> pa.Array:
        return pa.array([without(t.as_py(), s.as_py()) if s.is_valid else t.as_py() for t, s in zip(texts, all_spans)], pa.string())
    text = F.arrow_udf(cut, "string")("text", spans)
    unsure, rest = split(docs.withColumn(digest, _digest(docs)), digest, found)
    cleaned = unsure.join(found, digest, "left").withColumn("text", text)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col(spans).isNull(), F.col("n_chars")).otherwise(F.length("text").cast(docs.schema["n_chars"].dataType)))
    cleaned = cleaned.where(F.col(spans).isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return rest.select(*columns).unionByName(cleaned.select(*columns))
