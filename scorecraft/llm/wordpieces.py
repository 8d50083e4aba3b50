"""Encoding texts to token ids and back, with a word-level BPE tokenizer file.

Frequent words are looked up in a lexicon that is compiled once from the whole corpus and that every
worker memory-maps; all other words are merged pair by pair. Both ways give the ids of the library
that the file was made for.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
import uuid
from collections import Counter, defaultdict
from functools import lru_cache
from io import BytesIO
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecraft.llm.lexicon import Lexicon
from scorecraft.llm.tables import Scratch
from scorecraft.sources.storage import _hadoop_fs, shared_dir

NEVER = 1 << 62
LONG_WORD = 100
# Letters that Unicode added after 15.1, where libraries differ, lie in these ranges.
_RECENT = re.compile("[ᲀ-᲏Ꟁ-ꟿ\U00010000-\U0010ffff]")


def ascii_pattern(pattern: str) -> str:
    """The pattern with the ASCII members of its classes spelt out, so that a faster library matches the same in ASCII texts."""
    def members(escape: str) -> str:
        return "".join(rf"\x{i:02x}" for i in range(128) if regex.match(escape, chr(i)))
    inside = lambda found: re.sub(r"\\s|\\p\{[LN]\}", lambda c: members(c[0]), found[0])
    return re.sub(r"\[[^\]]*\]", inside, pattern)


class WordPieces:
    """The rules of one tokenizer file: normal form, words, and merges of byte pairs."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        steps = [s["type"] for s in (spec["normalizer"] or {}).get("normalizers", [])]
        first, *rest = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        if (steps != ["NFC", "Replace", "Lowercase"] or first.get("behavior") != "Removed" or not first["invert"]
                or [s["type"] for s in rest] != ["ByteLevel"] or spec["decoder"] or not model["end_of_word_suffix"]):
            raise ValueError(f"{path} is not a word-level BPE file of the kind that is supported")
        self.library = Tokenizer.from_file(path)
        self.words = regex.compile(first["pattern"]["Regex"]).findall
        self.ascii_words = re.compile(ascii_pattern(first["pattern"]["Regex"])).findall
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        names = {i: t for t, i in (vocab | self.special).items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letter = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in plain)}
        self.byte = {c: b for b, c in letter.items()}
        self.inner = np.array([vocab[letter[b]] for b in range(256)])
        self.last = np.array([vocab[letter[b] + end] for b in range(256)])
        self.merges = {vocab[a] << 32 | vocab[b]: rank << 32 | vocab[a + b] for rank, (a, b) in enumerate(model["merges"])}
        self.pairs = np.array(sorted(self.merges))
        self.pair_rank, self.pair_token = np.divmod([self.merges[p] for p in self.pairs.tolist()], 1 << 32)

    def split(self, text: str) -> list[str | int]:
        """Words of a text in normal form; special tokens, which a text may spell out, as their ids."""
        if text.isascii() and not any(s in text for s in self.special):
            return self.ascii_words(text.lower())
        out: list[str | int] = []
        for part in self.specials.split(text) if self.specials else [text]:
            if part in self.special:
                out.append(self.special[part])
            elif any(unicodedata.category(c) == "Cn" for c in set(_RECENT.findall(part))):
                found = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(part))
                out += [bytes(map(self.byte.__getitem__, word)).decode() for word, _ in found]
            else:
                out += self.words(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        return out

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Little-endian token ids of each non-empty word.

        The earliest-learnt pair of a word is merged first, the leftmost of equal ones. Words of one
        length are merged side by side; long ones on their own.
        """
        out, by_length = [b""] * len(words), defaultdict(list)
        for i, word in enumerate(words):
            by_length[len(word)].append(i)
        for length, places in by_length.items():
            if length > LONG_WORD:
                for i in places:
                    out[i] = np.array(self._merge_long(words[i]), "<u4").tobytes()
                continue
            raw = np.frombuffer(b"".join(map(words.__getitem__, places)), np.uint8).reshape(-1, length)
            ids = self.inner[raw]
            ids[:, -1] = self.last[raw[:, -1]]
            ids, sizes = self._merge_rows(ids)
            flat, ends = ids[np.arange(length) < sizes[:, None]].astype("<u4").tobytes(), (4 * np.cumsum(sizes)).tolist()
            for i, start, end in zip(places, [0, *ends], ends):
                out[i] = flat[start:end]
        return out

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair among the merges, NEVER for the others, and the token it becomes."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.pair_rank[at], NEVER), self.pair_token[at]

    def _merge_rows(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge every row of ids as far as possible; the ids, moved to the left, and how many each row has."""
        done, sizes = ids.copy(), np.full(len(ids), ids.shape[1])
        going = np.arange(len(ids))
        ranks = self._ranks(ids[:, :-1], ids[:, 1:])[0]
        while ids.shape[1] > 1:
            best = ranks.argmin(axis=1)
            more = ranks[np.arange(len(ids)), best] < NEVER
            done[going[~more], :ids.shape[1]], sizes[going[~more]] = ids[~more], ids.shape[1]
            going, best, ids, ranks = going[more], best[more], ids[more], ranks[more]
            row = np.arange(len(ids))
            token = self._ranks(ids[row, best], ids[row, best + 1])[1]
            kept = np.arange(ids.shape[1] - 1) + (np.arange(ids.shape[1] - 1) > best[:, None])
            ids = np.take_along_axis(ids, kept, axis=1)
            ids[row, best] = token
            ranks = np.take_along_axis(ranks, kept[:, :-1] + (kept[:, :-1] == best[:, None]) * (best[:, None] < ids.shape[1] - 1), axis=1)
            for place in (best - 1, best):
                inside = (place >= 0) & (place < ids.shape[1] - 1)
                r, c = row[inside], place[inside]
                ranks[r, c] = self._ranks(ids[r, c], ids[r, c + 1])[0]
        done[going, :1], sizes[going] = ids, 1
        return done, sizes

    def _merge_long(self, word: bytes) -> list[int]:
        """The ids of one word by a heap of pairs, for time in proportion to n log n."""
        ids = self.inner[np.frombuffer(word, np.uint8)].tolist()
        ids[-1] = int(self.last[word[-1]])
        known, n = self.merges.get, len(ids)
        after, before = [*range(1, n), -1], [*range(-1, n - 1)]
        heap = [(best, i) for i in range(n - 1) if (best := known(ids[i] << 32 | ids[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            best, i = heapq.heappop(heap)
            j = after[i]
            if ids[i] < 0 or j < 0 or known(ids[i] << 32 | ids[j]) != best:
                continue
            ids[i], ids[j], after[i] = best & 0xFFFFFFFF, -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right >= 0 and (pair := known(ids[left] << 32 | ids[right])) is not None:
                    heapq.heappush(heap, (pair, left))
        return [i for i in ids if i >= 0]

    def encode(self, texts: list[str], lexicon: Lexicon) -> list[bytes]:
        """Little-endian 32-bit token ids of each text."""
        split = [self.split(t) for t in texts]
        distinct = [w for w in dict.fromkeys(chain.from_iterable(split)) if isinstance(w, str)]
        spelt = [w.encode() for w in distinct]
        found = lexicon.tokens(lexicon.find(spelt))
        unseen = [i for i, ids in enumerate(found) if not ids]
        for i, ids in zip(unseen, self.merge([spelt[i] for i in unseen])):
            found[i] = ids
        ids = dict(zip(distinct, found)) | {i: i.to_bytes(4, "little") for i in self.special.values()}
        return [b"".join(map(ids.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def pieces(path: str) -> WordPieces:
    return WordPieces(path)


@lru_cache(maxsize=2)
def shipped_lexicon(name: str) -> Lexicon:
    return Lexicon(np.load(SparkFiles.get(name), mmap_mode="r"))


def default_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fit_lexicon(docs: DataFrame, tokenizer_file: str | None = None, size: int = 1 << 17, longest: int = 40) -> str:
    """Compile the most frequent words of all texts, at most `size`, and ship them to every executor; the name to encode with.

    Words are taken by steps of frequency, so that only those taken reach the driver. Words of more
    than `longest` bytes are left to merging. The choice of words changes the speed of encoding, never
    its result. The file lies in the shared checkpoint folder, from where Spark copies it to executors,
    new ones included.
    """
    spark = docs.sparkSession
    path, words = tokenizer_file or default_file(), Scratch(spark, "words")

    def count(batches):
        split, seen = pieces(path).split, Counter()

        def rows():
            short = {w: n for w, n in seen.items() if isinstance(w, str) and len(w) <= longest}
            seen.clear()
            return pa.RecordBatch.from_arrays([pa.array(list(short), pa.string()), pa.array(list(short.values()), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in batch.column(0):
                seen.update(split(text.as_py() or ""))
                if len(seen) > 1 << 19:
                    yield rows()
        yield rows()

    counts = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = words.save(counts.where((F.octet_length("word") <= longest) & (F.col("n") > 1)))
    step = F.floor(F.log2("n") * 16)
    steps = sorted(words.groupBy(step).count().collect(), reverse=True)
    taken = [s for (s, _), total in zip(steps, accumulate(n for _, n in steps)) if total <= size]
    frequent = [r["word"].encode() for r in words.where(step >= taken[-1]).collect()] if taken else []
    buffer = BytesIO()
    np.save(buffer, Lexicon.build(dict(zip(frequent, pieces(path).merge(frequent)))))
    name = f"lexicon-{uuid.uuid4().hex[:12]}.npy"
    fs, target = _hadoop_fs(spark, f"{shared_dir(spark)}/scorecraft/lexicon/{name}")
    out = fs.create(target, False)
    out.write(bytearray(buffer.getvalue()))
    out.close()
    spark.sparkContext.addFile(target.toString())
    return name


def encode(text, lexicon: str, tokenizer_file: str | None = None):
    """Token ids of each text as little-endian 32-bit integers; null counts as empty.

    Texts are encoded whole. A special token that a text spells out becomes that token.
    """
    path = tokenizer_file or default_file()

    def of(texts: pa.Array) -> pa.Array:
        return pa.array(pieces(path).encode([t.as_py() or "" for t in texts], shipped_lexicon(lexicon)), pa.binary())
    return F.arrow_udf(of, "binary")(text)


def decode(ids, tokenizer_file: str | None = None):
    """Text of each row of token ids: their tokens, joined by spaces; null gives null."""
    path = tokenizer_file or default_file()

    def of(rows: pa.Array) -> pa.Array:
        return pa.array([None if r.as_py() is None else pieces(path).decode(r.as_py()) for r in rows], pa.string())
    return F.arrow_udf(of, "string")(ids)
