"""Operators on documents, on small rows that the tests make up."""

import os
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from scorecraft.llm import mixing, packing, passages, quality, simhash, suffixtree
from scorecraft.llm.texts import normal, shingle_hashes

SCHEMA = "doc_id long, text string, source string, row int"


def words(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abdefgiklmnoprstu"), rng.integers(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: odd, repeated and long ones, and columns whose names operators use themselves."""
    base = words(1, 300).split()
    near = base.copy()
    near[150] = "changed"
    rows = [(1, " ".join(base), "a", 1), (2, " ".join(near), "a", 2), (3, " ".join(base), None, 3), (3, " ".join(base), None, 4),
            (None, words(2, 80), "b", 5), (4, None, "b", 6), (5, "", "b", 7), (6, " \t\n", None, 8), (7, "One\x0bTWO", "c", 9), (8, words(3, 20_000), "c", 10),
            (9, words(4, 40) + " " + " ".join(base[100:200]) + " " + words(5, 40), "a", 11)]
    return spark.createDataFrame(rows, SCHEMA).withColumn("fp", F.lit("kept"))


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shingle_hash_is_sparks(spark):
    got = shingle_hashes(normal("Ab  c\tÉ d e"), 4).view(np.int64).tolist()
    assert got == list(spark.range(1).select(F.xxhash64(F.lit("ab c É d")), F.xxhash64(F.lit("c É d e"))).first())


def test_fingerprint_matches_counting_bits():
    text = words(7, 50)
    hashes = shingle_hashes(normal(text), 4).tolist()
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) & (1 << 64) - 1 == want
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_every_four_matching_bytes_share_a_list():
    sets = simhash.byte_sets(4)
    assert len(sets) == 20 and all(any(set(s) <= set(m) for s in sets) for m in combinations(range(8), 4))


@pytest.mark.parametrize("block", [4, 2048])
def test_fingerprint_links_match_brute_force(spark, block):
    from scorecraft.llm.components import merge_labels
    from scorecraft.llm.tables import Scratch
    rng = np.random.default_rng(5)
    seeds = rng.integers(0, 1 << 63, 30, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (30, 12), dtype=np.uint64)
    values = np.unique(np.concatenate((seeds, np.bitwise_xor.accumulate(np.column_stack((seeds, flips)), axis=1).ravel())))
    left, right = np.nonzero(np.bitwise_count(values[:, None] ^ values[None]) <= 4)
    groups = merge_labels(np.arange(len(values)), left, right)
    frame = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fp long")
    got = {r["node"]: r["component"] for r in simhash.link_fingerprints(frame, Scratch(spark, "test"), block=block).collect()}
    labels = [got.get(int(v), int(v)) for v in values.view(np.int64)]
    assert len(set(zip(labels, groups.tolist()))) == len(set(labels)) == len(set(groups.tolist()))


def test_near_duplicates_and_the_one_kept(spark, docs):
    got = {(r["doc_id"], r["fingerprint"]): r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert {got[k] for k in got if k[0] in (1, 2, 3)} == {1} and {got[k] for k in got if k[0] in (4, 5, 6)} == {4}
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r["row"] for r in kept.collect()) == [1, 5, 6, 9, 10, 11]
    assert simhash.near_duplicates(empty(spark)).count() == simhash.keep_one(empty(spark)).count() == 0


def test_repeated_passages_are_found_once_and_removed(spark, docs):
    found = passages.repeated_passages(docs, min_words=50)
    spans = {(r["doc_id"], r["start"], r["end"], r["origin_id"]) for r in found.collect()}
    assert (9, 40, 140, 1) in spans and {s[0] for s in spans} == {2, 3, 9}
    left = {r["row"]: r["text"] for r in passages.remove_repeats(docs).collect()}
    assert set(left) == {1, 5, 6, 7, 8, 9, 10, 11}
    assert left[11] == words(4, 40) + " " + words(5, 40) and left[9] == "One\x0bTWO" and left[6] is None
    assert passages.remove_repeats(empty(spark)).count() == 0


def test_passage_is_found_where_earlier_documents_hold_parts_of_it(spark):
    text = words(20, 90).split()
    rows = [(1, " ".join(text[:45]), "a", 1), (2, " ".join(text[45:]), "a", 2), (3, " ".join(text), "a", 3), (4, " ".join(text), "a", 4)]
    found = passages.repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r["doc_id"], r["origin_id"], r["start"], r["end"]) for r in found} == {(4, 3, 0, 90)}


def test_changed_and_periodic_passages_are_found(spark):
    """Made-up passages of 60 words with 6 to 12 of them replaced, and one sentence and one word said over and over."""
    rng, rows = np.random.default_rng(5), []
    for i in range(90):
        text = words(1000 + i, 60).split()
        rows.append((i, " ".join([words(2000 + i, 70), *text, words(3000 + i, 70)]), "a", i))
        for at in 1 + rng.choice(58, 6 + i % 7, replace=False):
            text[at] = f"new{at}"
        rows.append((1000 + i, " ".join([words(4000 + i, 80), *text, words(5000 + i, 80)]), "a", i))
    for i, part in enumerate((words(30, 15) + " ", "again ")):
        rows += [(j + i, f"{words(j + i, 30)} {part * (60 // len(part.split()))}{words(j + i + 50, 30)}", "a", 0) for j in (5000, 6000)]
    found = passages.repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    pairs = {(r["doc_id"], r["origin_id"]) for r in found}
    assert {(6000, 5000), (6001, 5001)} <= pairs and all(r["similarity"] >= 0.8 and r["end"] - r["start"] >= 50 for r in found)
    assert sum((1000 + i, i) in pairs for i in range(90)) >= 85


def test_chain_takes_ordered_matches_and_leaves_crossing_ones():
    parts = [(0, 20, 100), (25, 45, 124), (30, 34, 10), (50, 70, 152)]
    assert passages.chains(parts)[0] == [parts[0], parts[1], parts[3]]


def test_every_source_is_read_in_full_and_none_too_often(spark, docs):
    mixed = mixing.mix(docs, max_repetition=2.0)
    count = Counter(r["row"] for r in mixed.collect())
    assert set(count) == set(range(1, 12)) and max(count.values()) <= 2 and count[10] == 1
    assert mixing.mix(empty(spark)).count() == 0


def test_mix_keeps_columns_of_any_name(spark, docs):
    names = ["size", "passes", "left", "blocks", "readings", "before", "total", "rank", "doc", "epoch"]
    mixed = mixing.mix(docs.select("*", *[F.concat(F.lit(c), "row").alias(c) for c in names]))
    assert mixed.columns == [*docs.columns, *names, "epoch_", "turn"]
    plain = sorted(r["row"] for r in mixing.mix(docs).collect())
    rows = mixed.collect()
    assert sorted(r["row"] for r in rows) == plain and all(r[c] == f"{c}{r['row']}" for r in rows for c in names)


def test_without_labels_no_document_is_rejected(spark, docs, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path)).count() == docs.count()


def test_second_readings_come_after_all_first_ones(spark):
    rows = [(i, words(i % 7, 10), "big" if i % 10 else "small", i) for i in range(400)]
    order = [r["row"] for r in corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, SCHEMA), "").collect()]
    again = [i for i, row in enumerate(order) if row in order[:i]]
    assert again and again == list(range(400, len(order)))


def test_mix_spends_its_budget_and_meets_its_entropy(spark):
    rows = [(i, "w " * 10, "big" if i % 10 else "small", i) for i in range(2000)]
    frame = spark.createDataFrame(rows, SCHEMA)
    read = {r["source"]: r["n"] for r in mixing.mix(frame, target_entropy=0.9, max_repetition=None, budget=10_000).groupBy("source").agg(F.count("*").alias("n")).collect()}
    share = np.array(list(read.values())) / sum(read.values())
    assert abs(sum(read.values()) - 1000) <= 4 and abs(-(share * np.log2(share)).sum() - 0.9) < 0.01


def test_pieces_rebuild_every_document(spark, docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), capacity=256).toPandas()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [1] and (own.doc_tokens == len(ids)).all()
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 256
    assert packing.pack(empty(spark)).count() == 0


def test_cut_fills_every_class_well():
    for n in range(1, 5000):
        pieces = packing.cut(n, 2048)
        assert sum(pieces) == n and len(pieces) <= n // 2048 + 5
        assert all(p * (2048 // p) >= 2048 * 31 / 32 - 2048 // p or p <= 64 for p in pieces)


def test_fast_and_steady_tokenizers_agree():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encode, plain = packing.encoder(path), Tokenizer.from_file(path)
    rng = np.random.default_rng(3)
    parts = ["<|endoftext|>", " ", "\n", "\t", "é", "Don't", "12", "…", "漢字", "😀", "\x00", "\x85", "²", "\r\n", "a" * 3000]
    for _ in range(500):
        text = "".join(rng.choice(parts, rng.integers(0, 10)))
        assert encode(text) == plain.encode(text, add_special_tokens=False).ids


def test_quality_is_learnt_from_one_bad_passage(spark):
    """Made-up junk: one passage of shouted words among clean ones marks a document as bad."""
    rows, labels = [], []
    for i in range(400):
        text = words(i, 200).split()
        if i % 2:
            text[50:100] = [w.upper() + "!!" for w in text[50:100]]
        rows.append((i, " ".join(text), "s", i))
        labels.append((i, 1 - i % 2))
    frame, truth = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int")
    model = quality.fit_quality(frame, truth)
    scored = frame.select("doc_id", quality.held_out("doc_id").alias("out"), quality.quality_score(model, "text").alias("s")).collect()
    assert [r["out"] for r in scored] == [zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2 for r in scored]
    assert np.mean([(r["s"] >= 0.5) == (r["doc_id"] % 2 == 0) for r in scored if r["out"]]) > 0.95
    odd = spark.createDataFrame([(1, None, "s", 1), (2, "", None, 2)], SCHEMA)
    assert all(0 <= r[0] <= 1 for r in odd.select(quality.quality_score(model, "text")).collect())
    assert quality.fit_quality(empty(spark), truth.limit(0)).score("a") >= 0


def test_attention_gradient_matches_differences():
    bags = [quality.passages(words(i, 120)) for i in range(6)]
    labels, rows = np.array([0, 1, 0, 1, 1, 0.0]), np.concatenate(bags)
    starts = np.concatenate(([0], np.cumsum([len(b) for b in bags])[:-1]))
    model = quality.train(bags, labels, steps=3)
    loss = lambda: -np.mean(np.log(np.where(labels == 1, p := model.forward(rows, starts)["p"], 1 - p)))
    for name, gradient in model.gradient(model.forward(rows, starts), starts, labels).items():
        weight, at = model.weights[name], np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        weight[at] += 1e-5
        high = loss()
        weight[at] -= 2e-5
        assert abs((high - loss()) / 2e-5 - gradient[at]) < 1e-5
        weight[at] += 1e-5


def test_suffix_tree_is_a_distribution_and_uses_the_longest_context():
    texts = [normal(words(i, 50)) for i in range(20)]
    contexts = {b"": dict(Counter(b"\n".join(texts) + b"\n"))}
    for size in (1, 2):
        for text in texts:
            data = b"\n" * size + text + b"\n"
            for i in range(size, len(data)):
                own = contexts.setdefault(data[i - size:i], {})
                own[data[i]] = own.get(data[i], 0) + 1
    tree = suffixtree.compile_tree(contexts)
    width = tree.score.shape[1]
    assert np.allclose((10.0 ** tree.score[:, :-1]).sum(1) + 10.0 ** tree.score[:, -1] * (257 - width), 1, atol=1e-5)

    def slow(text):
        state, total = 0, 0.0
        for x in b"\n" * suffixtree.DEPTH + text + b"\n":
            before, state = state, tree.move[state, tree.symbol[x]]
            total += tree.score[before, tree.symbol[x]]
        return total - sum(tree.score[s, tree.symbol[10]] for s in _start_states(tree))
    got = tree.log10([*texts, b"", "é".encode()])
    assert np.allclose(got, [slow(t) for t in [*texts, b"", "é".encode()]], atol=1e-3)


def _start_states(tree):
    state = 0
    for _ in range(suffixtree.DEPTH):
        yield state
        state = tree.move[state, tree.symbol[10]]


def test_document_scores_match_plain_counts(spark, docs):
    scored = suffixtree.score_documents(docs, F.col("row") != 11, common_share=0.001).collect()
    counts = Counter()
    for r in docs.where("row <> 11").collect():
        counts.update([*normal(r["text"]).split(), b"\n"])
    total, spread = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    text = {r["doc_id"]: [*normal(r["text"]).split(), b"\n"] for r in docs.collect()}
    assert len(scored) == 11
    for r in scored:
        own = text[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert abs(r["base_score"] - sum(np.log10((counts[w] + 0.5) / spread) for w in own)) < 1e-6 and r["score"] < 0
    assert suffixtree.score_documents(empty(spark), F.lit(True)).count() == 0


def test_seeds_do_not_depend_on_the_texts_beside_them():
    """Made-up texts: odd, repeated and periodic ones, and one of several blocks."""
    texts = [None, "", " \t", "One\x0btwo", words(1, 60), words(1, 60), "go " * 200, "go " * 200, words(2, 300_000), words(1, 60).upper() + " "]
    column = pa.array(texts, pa.string())
    hashes, sizes = passages.word_hashes(column, block=1000)
    assert sizes.tolist() == [len(normal(t).split()) for t in texts] and len(set(hashes.tolist())) == len({w for t in texts for w in normal(t).split()})
    seeds, row, at = passages.seeds_of(column, 45)
    for i in range(len(texts)):
        alone = passages.seeds_of(column.slice(i, 1), 45)
        assert sorted(zip(*(x.tolist() for x in (alone[0], alone[2])))) == sorted(zip(seeds[row == i].tolist(), at[row == i].tolist()))
    assert set(seeds[row == 4].tolist()) == set(seeds[row == 9].tolist()) and (row == 6).sum() > 3
