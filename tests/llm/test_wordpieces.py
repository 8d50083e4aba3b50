"""Word-level BPE encoding against the library that the tokenizer file belongs to. The texts are made up for the tests."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scorecraft.llm import wordpieces
from scorecraft.llm.lexicon import Lexicon, shared_states

PIECES = ["Σ", "ΑΣ", "İ", "ß", "é", "가", "<|endoftext|>", "<|EndOfText|>", " ", "\n", " ", " ", "\x1c", "'s", "'LL", "12", "½",
          "ǅ", "​", "😀", "\U00011de0", "\U00010d50", "a" * 300, "ab" * 300, "!" * 150, "中文字", "\x00", "'", "The", "running", "quick"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    return ["".join(rng.choices(PIECES, k=rng.randint(0, 12))) for _ in range(3000)] + ["the quick fox " * 30_000]


def test_lexicon_finds_its_words_only():
    words = [b"a", b"tap", b"taps", b"top", b"tops", b"\xff\x00"]
    lexicon = Lexicon(Lexicon.build({w: bytes([i, 0, 0, 0]) * 2 for i, w in enumerate(words)}))
    found = lexicon.find([*words, b"", b"t", b"tapsy", b"b", b"\xff"])
    assert lexicon.tokens(found) == [bytes([i, 0, 0, 0]) * 2 for i in range(6)] + [b""] * 5 and (found[6:] == -1).all()
    assert len(shared_states(sorted(words))) == 6  # "tap(s)" and "top(s)" share all states after their vowel
    assert (Lexicon(Lexicon.build({})).find([b"a", b""]) == -1).all()


def test_ids_and_texts_are_the_librarys(spark, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(-1, None, 1), (None, "x", 1), (3, texts[3], 1)], "doc_id long, text string, ids int")
    name = wordpieces.fit_lexicon(docs, size=40)
    encoded = docs.select("doc_id", wordpieces.encode("text", name).alias("ids"))
    got = encoded.select("doc_id", "ids", wordpieces.decode("ids").alias("decoded")).collect()
    assert len(got) == len(texts) + 3
    for doc, ids, decoded in got:
        text = "x" if doc is None else "" if doc < 0 else texts[doc]
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want and decoded == library.decode(want, skip_special_tokens=False)


def test_no_documents_and_other_files(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert none.select(wordpieces.encode("text", wordpieces.fit_lexicon(none))).count() == 0
    assert spark.range(1).select(wordpieces.decode(F.lit(None).cast("binary"))).first()[0] is None
    with pytest.raises(ValueError, match="not a word-level"):
        wordpieces.WordPieces(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
