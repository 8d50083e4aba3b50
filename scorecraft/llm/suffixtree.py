"""Language-model scores from a probabilistic suffix tree.

The tree predicts the next byte of a text from the longest retained context before it. Contexts have up
to five bytes and are retained if they are frequent and their next-byte distribution diverges from that
of the context without its first byte. Distributions are smoothed towards the shorter context. For
scoring, the tree is compiled into an automaton whose states are the longest known suffixes.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecraft.llm.tables import Scratch
from scorecraft.llm.texts import normal

DEPTH = 5
END = b"\n"
CHUNK = 1 << 22


def stream(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normal texts as one byte array with `DEPTH` end marks before and after each; first and last place of each text's symbols."""
    gap = END * DEPTH
    size = np.array([len(t) for t in texts], np.int64)
    first = DEPTH + np.concatenate(([0], np.cumsum(size + DEPTH)[:-1]))
    return np.frombuffer(gap + gap.join(texts) + gap, np.uint8), first, first + size


def grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct contexts of full depth with their next byte, packed into an integer, and how often each occurs."""
    data, first, last = stream(texts)
    packed = np.zeros(len(data) - DEPTH, np.int64)
    for i in range(DEPTH + 1):
        packed = packed << 8 | data[i:len(data) - DEPTH + i]
    inside = np.zeros(len(data) + 1, np.int8)
    inside[first] = 1
    np.subtract.at(inside, last + 1, 1)
    return np.unique(packed[np.cumsum(inside[:-1])[DEPTH:] > 0], return_counts=True)


def chunks(texts, size: int = CHUNK):
    """Runs of consecutive normal texts of about `size` bytes."""
    held, total = [], 0
    for text in texts:
        held.append(text)
        total += len(text)
        if total >= size:
            yield held
            held, total = [], 0
    if held:
        yield held


def token_key(token: bytes) -> int:
    return xxhash.xxh64_intdigest(token) - (1 << 63)


@dataclass
class Automaton:
    """Next state and log10 probability for each state and symbol; `symbol` maps bytes to symbols."""

    symbol: np.ndarray
    move: np.ndarray
    score: np.ndarray

    def log10(self, texts: list[bytes], lanes: int = 4096) -> np.ndarray:
        """Log probability of each normal text with its end.

        The state depends on the last `DEPTH` bytes only, so the stream is read in many lanes at once,
        each starting `DEPTH` bytes early.
        """
        data, first, last = stream(texts)
        span = max(1, -(-(len(data) - DEPTH) // lanes))
        padded = np.append(data, np.full(span * lanes + DEPTH - len(data), END[0], np.uint8)) if span * lanes + DEPTH > len(data) else data
        columns = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(self.symbol[padded], span + DEPTH)[::span][:lanes].T)
        width, move, score = self.move.shape[1], self.move.ravel(), self.score.ravel()
        state, out = np.zeros(columns.shape[1], np.int64), np.empty((span, columns.shape[1]), np.float32)
        for t, symbols in enumerate(columns):
            at = state * width + symbols
            if t >= DEPTH:
                out[t - DEPTH] = score[at]
            state = move[at]
        total = np.concatenate(([0.0], np.cumsum(out.T.ravel(), dtype=np.float64)))
        return total[last + 1 - DEPTH] - total[first - DEPTH]


def compile_tree(contexts: dict[bytes, dict[int, int]]) -> Automaton:
    """Automaton of retained contexts with their next-byte counts; the empty context is always there."""
    root = contexts.get(b"", {})
    seen = sorted({x for nexts in contexts.values() for x in nexts} | set(END))
    symbol = np.full(256, len(seen), np.int64)
    symbol[seen] = np.arange(len(seen))
    width = len(seen) + 1  # the last symbol stands for any byte never seen
    names = sorted({c[:i] for c in contexts for i in range(len(c) + 1)} | {b""}, key=len)
    number = {name: i for i, name in enumerate(names)}
    move, score = np.zeros((len(names), width), np.int32), np.zeros((len(names), width))
    chance = {}
    total = sum(root.values())
    base = np.full(width, 0.5)
    for x, n in root.items():
        base[symbol[x]] += n
    chance[b""] = base / (total + 0.5 * width)
    for name in sorted(contexts, key=len):
        if name:
            shorter = next(name[i:] for i in range(1, len(name) + 1) if name[i:] in chance)
            nexts = contexts[name]
            own = chance[shorter] * len(nexts)  # as much weight as there are different next bytes
            for x, n in nexts.items():
                own[symbol[x]] += n
            chance[name] = own / own.sum()
    for name, i in number.items():
        if name:
            move[i] = move[number[next(name[k:] for k in range(1, len(name) + 1) if name[k:] in number)]]
            score[i] = np.log10(chance[next(name[k:] for k in range(len(name) + 1) if name[k:] in chance)])
        else:
            score[i] = np.log10(chance[b""])
        for x in seen:
            if name + bytes([x]) in number:
                move[i, symbol[x]] = number[name + bytes([x])]
    score[:, -1] -= math.log10(max(1, 257 - width))
    return Automaton(symbol, move, score.astype(np.float32))


def retained(counted: DataFrame, scratch: Scratch, least_share: float, divergence: float) -> dict[bytes, dict[int, int]]:
    """Contexts to keep, from counts (gram, n) of full-depth contexts with their next byte.

    A context must hold `least_share` of all symbols, so each length has at most 1 / least_share of them,
    and its distribution must differ from the shorter context's by `divergence` nats for each next byte
    it has, summed over its occurrences.
    """
    total = counted.agg(F.sum("n")).first()[0] or 0
    levels = [counted.groupBy(F.lit(0).cast("long").alias("context"), F.col("gram").bitwiseAND(F.lit(255)).alias("next")).agg(F.sum("n").alias("n"))]
    out = {b"": {r["next"]: r["n"] for r in levels[0].collect()}}
    for depth in range(1, DEPTH + 1):
        context = F.shiftright("gram", 8).bitwiseAND(F.lit((1 << 8 * depth) - 1))
        level = counted.groupBy(context.alias("context"), F.col("gram").bitwiseAND(F.lit(255)).alias("next")).agg(F.sum("n").alias("n"))
        sums = level.groupBy("context").agg(F.sum("n").alias("all")).where(F.col("all") >= least_share * total)
        levels.append(scratch.save(level.join(sums, "context")))
    for depth in range(1, DEPTH + 1):
        level, mask = levels[depth], F.lit((1 << 8 * (depth - 1)) - 1)
        shorter = levels[depth - 1] if depth > 1 else levels[0].withColumn("all", F.lit(total))
        shorter = shorter.select(F.col("context").alias("shorter"), "next", (F.col("n") / F.col("all")).alias("q"))
        gain = level.withColumn("shorter", F.col("context").bitwiseAND(mask)).join(shorter, ["shorter", "next"]).groupBy("context").agg(
            F.sum(F.col("n") * F.log(F.col("n") / F.col("all") / F.col("q"))).alias("gain"), F.count("*").alias("kinds"))
        kept = level.join(gain.where(F.col("gain") > divergence * F.col("kinds")), "context").select("context", "next", "n").toArrow()
        for c, x, n in zip(*(kept[k].to_pylist() for k in ("context", "next", "n"))):
            out.setdefault(c.to_bytes(depth, "big"), {})[x] = n
    return out


def score_documents(docs: DataFrame, is_training, least_share: float = 4e-6, divergence: float = 1.0, common_share: float = 5e-7) -> DataFrame:
    """Log probabilities of every row of `docs` (doc_id, text) under models learnt from the rows of `is_training`.

    `score` is the suffix tree's log10 probability of the text's words in lower case, single spaces and
    the end. `base_score` is that of a smoothed unigram model of the words and the end, with n_tokens,
    n_known (tokens seen in training) and train_tokens. Null texts count as empty; repeated rows are
    scored each time and counted each time. Without training rows both models are uniform.

    Counts cover all training rows. Tokens with at least `common_share` of all occurrences, at most
    1 / common_share of them, are looked up in each task; counts of the others are joined.
    """
    scratch = Scratch(docs.sparkSession, "suffixtree")

    def count(batches):
        def table(kind, keys, counts):
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys), pa.array(counts)], ["kind", "key", "n"])
        keys, counts, tokens = np.zeros(0, np.int64), np.zeros(0, np.int64), Counter()
        for batch in batches:
            for texts in chunks(normal(t.as_py()) for t in batch.column(0)):
                own, n = grams(texts)
                keys, at = np.unique(np.concatenate((keys, own)), return_inverse=True)
                counts = np.bincount(at, np.concatenate((counts, n))).astype(np.int64)
                for text in texts:
                    tokens.update(text.split(b" ") if text else ())
                tokens[END] += len(texts)
                if len(tokens) > 1 << 20:
                    yield table(0, np.fromiter(map(token_key, tokens), np.int64), np.fromiter(tokens.values(), np.int64))
                    tokens = Counter()
        yield table(1, keys, counts)
        yield table(0, np.fromiter(map(token_key, tokens), np.int64), np.fromiter(tokens.values(), np.int64))

    training = docs.where(F.coalesce(is_training, F.lit(False))).select("text")
    counted = scratch.save(training.mapInArrow(count, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n")), partition_by=["kind"])
    tokens = counted.where("kind = 0").select("key", "n")
    kinds, total = tokens.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    tree = compile_tree(retained(counted.where("kind = 1").select(F.col("key").alias("gram"), "n"), scratch, least_share, divergence))
    common = tokens.where(F.col("n") >= common_share * total).toArrow()
    spread = total + 0.5 * (kinds + 1)
    model = docs.sparkSession.sparkContext.broadcast((tree, common["key"].to_numpy(), common["n"].to_numpy()))

    def score(batches):
        tree, keys, counts = model.value
        known = dict(zip(keys.tolist(), np.log10((counts + 0.5) / spread).tolist()))
        cache: dict[bytes, float | None] = {}
        for batch in batches:
            rows = []
            for texts in chunks(normal(t.as_py()) for t in batch.column("text")):
                for text, own in zip(texts, tree.log10(texts).tolist()):
                    words = [*(text.split(b" ") if text else ()), END]
                    for w in set(words).difference(cache):
                        cache[w] = known.get(token_key(w))
                    found = [cache[w] for w in words]
                    rare = [token_key(w) for w, x in zip(words, found) if x is None]
                    rows.append((len(words), math.fsum(x for x in found if x is not None), own, rare))
                if len(cache) > 1 << 20:
                    cache.clear()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(
                zip(*rows), (pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64()))))], ["doc_id", "n_tokens", "common", "score", "rare"])

    scored = scratch.save(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, n_tokens long, common double, score double, rare array<long>").withColumn("row", F.monotonically_increasing_id()))
    # A rare token's count is at least 1 where it is found; what is not found has count 0.
    found = scored.select("row", F.explode("rare").alias("key")).join(tokens, "key").groupBy("row").agg(
        F.count("*").alias("seen"), F.sum(F.log10((F.col("n") + 0.5) / spread)).alias("more"))
    seen, more, missing = F.coalesce("seen", F.lit(0)), F.coalesce("more", F.lit(0.0)), math.log10(0.5 / spread)
    return scored.join(found, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_tokens") - F.size("rare") + seen).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("common") + more + (F.size("rare") - seen) * F.lit(missing)).alias("base_score"), "score")
