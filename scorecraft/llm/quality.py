"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages. Every passage is encoded from its spelling and repetition, a gated
attention network weighs the passages, and the weighted sum is scored. Attention weights are learned
from document labels alone, so one spoilt passage in a long document counts without being marked.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecraft.llm.tables import prepare_workers

PASSAGE_WORDS = 50
FEATURES = ("upper", "digits", "stops", "symbols", "word_length", "distinct", "length")
_CLASS = np.zeros((256, 5), np.uint8)  # lower, upper, digit, sentence punctuation, other symbol
for _b in range(33, 127):
    _c = chr(_b)
    _CLASS[_b, 0 if _c.islower() else 1 if _c.isupper() else 2 if _c.isdigit() else 3 if _c in ".,;:'\"-?" else 4] = 1
_CLASS[128:, 0] = 1


def passages(text: str | None) -> np.ndarray:
    """One feature row for each run of 50 words of the whole text; a single zero row if it has none."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return np.zeros((1, len(FEATURES)), np.float32)
    joined = b" ".join(words)
    raw = np.frombuffer(joined, np.uint8)
    starts = np.concatenate(([0], np.flatnonzero(raw == 32) + 1))[::PASSAGE_WORDS]
    counts = np.add.reduceat(_CLASS[raw], starts, axis=0, dtype=np.int64)
    size = np.diff(np.append(np.arange(0, len(words), PASSAGE_WORDS), len(words)))
    distinct = [len(set(words[i:i + PASSAGE_WORDS])) for i in range(0, len(words), PASSAGE_WORDS)]
    letters, total = np.maximum(counts[:, :2].sum(1), 1), counts.sum(1).clip(1)
    return np.column_stack((counts[:, 1] / letters, counts[:, 2] / total, counts[:, 3] / total, counts[:, 4] / total,
                            np.log(total / size), distinct / size, np.log(size))).astype(np.float32)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class AttentionModel:
    """Passage encoder, gated attention and output layer, with the scaling of the features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]
    documents: int = 0  # labelled documents it was trained on

    def forward(self, rows: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Scores `p` of the bags that begin at `starts`, with what the gradient needs."""
        w = self.weights
        x = np.clip((rows - self.mean) / self.scale, -8, 8)
        bag = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(rows))))
        h = np.tanh(x @ w["encode"] + w["bias"])
        tanh, gate = np.tanh(h @ w["attend"]), _sigmoid(h @ w["gate"])
        energy = (tanh * gate) @ w["weigh"]
        share = np.exp(energy - np.maximum.reduceat(energy, starts)[bag])
        share /= np.add.reduceat(share, starts)[bag]
        pooled = np.add.reduceat(share[:, None] * h, starts)
        return {"x": x, "bag": bag, "h": h, "tanh": tanh, "gate": gate, "share": share, "pooled": pooled,
                "p": _sigmoid(pooled @ w["out"] + w["base"][0])}

    def gradient(self, f: dict[str, np.ndarray], starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log-loss of the bags."""
        w, bag = self.weights, f["bag"]
        error = (f["p"] - labels) / len(labels)
        to_bag = np.outer(error, w["out"])[bag]
        pull = (f["h"] * to_bag).sum(1)
        energy = f["share"] * (pull - np.add.reduceat(f["share"] * pull, starts)[bag])
        mixed = np.outer(energy, w["weigh"])
        tanh = mixed * f["gate"] * (1 - f["tanh"] ** 2)
        gate = mixed * f["tanh"] * f["gate"] * (1 - f["gate"])
        inner = (f["share"][:, None] * to_bag + tanh @ w["attend"].T + gate @ w["gate"].T) * (1 - f["h"] ** 2)
        return {"encode": f["x"].T @ inner, "bias": inner.sum(0), "attend": f["h"].T @ tanh, "gate": f["h"].T @ gate,
                "weigh": (f["tanh"] * f["gate"]).T @ energy, "out": f["pooled"].T @ error, "base": error.sum(keepdims=True)}

    def score(self, text: str | None) -> float:
        return float(self.forward(passages(text), np.zeros(1, np.int64))["p"][0])


def train(bags: list[np.ndarray], labels: np.ndarray, width: int = 16, steps: int = 400, rate: float = 0.02,
          decay: float = 1e-4, seed: int = 7) -> AttentionModel:
    """Fit the network by Adam on all bags at once. Without bags every score is 0.5."""
    rng = np.random.default_rng(seed)
    d = len(FEATURES)
    shapes = {"encode": (d, width), "bias": (width,), "attend": (width, width), "gate": (width, width),
              "weigh": (width,), "out": (width,), "base": (1,)}
    weights = {k: rng.normal(0, 0.3, s) if len(s) > 1 or k == "weigh" else np.zeros(s) for k, s in shapes.items()}
    if not bags:
        return AttentionModel(np.zeros(d), np.ones(d), weights)
    rows = np.concatenate(bags)
    starts = np.concatenate(([0], np.cumsum([len(b) for b in bags])[:-1]))
    model = AttentionModel(rows.mean(0), rows.std(0) + 1e-3, weights, len(bags))
    first, second = ({k: np.zeros(s) for k, s in shapes.items()} for _ in range(2))
    for t in range(1, steps + 1):
        for k, g in model.gradient(model.forward(rows, starts), starts, labels).items():
            g = g + decay * weights[k]
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g * g
            weights[k] -= rate * (first[k] / (1 - 0.9 ** t)) / (np.sqrt(second[k] / (1 - 0.999 ** t)) + 1e-8)
    return model


def held_out(doc_id, folds: int = 4, fold: int = 2):
    """Whether a document is kept from training, by the CRC-32 of its id as text. False for null."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, max_documents: int = 4000) -> AttentionModel:
    """Learn from `labels` (doc_id, quality 0/1) of documents that are not held out.

    At most `max_documents` labelled documents are used, picked by a hash of the id, so the driver
    holds a bounded sample of passage features. Null labels and ids take no part; of repeated labels
    of one document the higher counts, and of repeated documents with one id the first text.
    """
    prepare_workers(docs.sparkSession)
    picked = (labels.where(F.col("quality").isin(0, 1) & ~held_out("doc_id") & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))

    def encode(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality").cast(pa.int32()),
                 pa.array([passages(t.as_py()).tobytes() for t in batch.column("text")], pa.binary())], ["doc_id", "quality", "rows"])

    found = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
    table = found.mapInArrow(encode, "doc_id long, quality int, rows binary").toArrow().sort_by("doc_id")
    bags = [np.frombuffer(r.as_py(), np.float32).reshape(-1, len(FEATURES)) for r in table["rows"]]
    return train(bags, table["quality"].to_numpy().astype(float))


def quality_score(model: AttentionModel, text):
    """The model's score of each text, 0 to 1; null counts as empty."""
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())
    return F.arrow_udf(of, "double")(text)
