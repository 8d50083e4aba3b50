"""Packing documents into sequences of fixed length by reciprocal-capacity classes.

A piece of more than capacity/(k+1) and at most capacity/k tokens belongs to class k, and a sequence
of class k holds exactly k pieces. Long documents are cut into full sequences; a rest that would
leave its class's sequences badly filled first gives up a piece that fits the next class exactly.
Every task packs its own documents, so packing needs no shuffle.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from scorecraft.llm.tables import prepare_workers

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PACKED = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_LONG_RUN = re.compile(r"\S{2000}|\s{2000}")


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str):
    """A function from a text to its token ids under a byte-level BPE tokenizer file.

    The file's vocabulary runs in the faster of two libraries that give the same ids; texts with very
    long unbroken runs go to the other, whose time does not grow with the square of a run.
    """
    import tiktoken
    from tokenizers import Tokenizer
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    steady = Tokenizer.from_file(tokenizer_file)

    def encode(text: str) -> list[int]:
        if _LONG_RUN.search(text):
            return steady.encode(text, add_special_tokens=False).ids
        return fast.encode(text, allowed_special="all")
    return encode


def cut(tokens: int, capacity: int, waste: float = 1 / 32) -> list[int]:
    """Lengths of a document's pieces, in order: full sequences, exact fits of a class, then the rest."""
    pieces, rest = [capacity] * (tokens // capacity), tokens % capacity
    while rest:
        count = capacity // rest
        fit = capacity // (count + 1)
        if count * rest >= capacity * (1 - waste) or rest <= capacity * waste:
            fit = rest
        pieces.append(fit)
        rest -= fit
    return pieces


class Packer:
    """Open sequences of one task, one for each class."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id, self.open = capacity, first_id, {}

    def close(self, pieces: list[tuple]) -> list[tuple]:
        offsets = np.cumsum([0] + [p[2] for p in pieces]).tolist()
        self.next_id += 1
        return [(*p, self.next_id - 1, o) for p, o in zip(pieces, offsets)]

    def add(self, piece: tuple) -> list[tuple]:
        """Put a piece (doc_id, start, length, ids, doc_tokens) into its class; the rows of a sequence it fills."""
        count = self.capacity // piece[2]
        held = self.open.setdefault(count, [])
        held.append(piece)
        return self.close(self.open.pop(count)) if len(held) == count else []

    def rest(self) -> list[tuple]:
        """What is left in unfilled sequences, longest pieces first, each into the first with room."""
        bins: list[list] = []
        for piece in sorted((p for held in self.open.values() for p in held), key=lambda p: -p[2]):
            home = next((b for b in bins if b[0] >= piece[2]), None)
            if home is None:
                bins.append(home := [self.capacity, []])
            home[0] -= piece[2]
            home[1].append(piece)
        return [row for b in bins for row in self.close(b[1])]


def pack(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of every document of `docs` (doc_id, text) with their place in a sequence.

    Each document is its token ids followed by `end_id`; null texts count as empty. One row per piece:
    start and length in the document, `ids` (little-endian 32-bit integers), doc_tokens, sequence_id
    and offset in that sequence. Every token lies in exactly one piece. Null ids stay null and repeated
    rows are packed each time. The tokenizer file defaults to byte_bpe_50k.json in $TOKENIZER_DIR.
    """
    prepare_workers(docs.sparkSession)
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def run(batches):
        encode = encoder(path)
        packer = Packer(capacity, TaskContext.get().partitionId() << 33)

        def table(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        rows, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array(encode(text.as_py() or "") + [end_id], "<u4")
                start = 0
                for length in cut(len(ids), capacity):
                    rows += packer.add((doc_id, start, length, ids[start:start + length].tobytes(), len(ids)))
                    start += length
                held += len(ids)
                if rows and held > 1 << 20:
                    yield table(rows)
                    rows, held = [], 0
        rows += packer.rest()
        if rows:
            yield table(rows)

    return docs.select("doc_id", "text").mapInArrow(run, PACKED)
