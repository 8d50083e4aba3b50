"""Named jobs over a folder of tables: (spark, base_dir) -> DataFrame, each applying one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.llm import (covertree, mixing, neighbours, packing, passages, quality, simhash, suffixtree, urls, vectorcodes, webpages,
                            whitening, wordpieces)
from scorecraft.llm.tables import Scratch, read

URL_RULES = [urls.Rule("allow", "org/"), urls.Rule("block", "example.org/es/"), urls.Rule("block", "example.org/en/1"),
             urls.Rule("allow", "com/fr/"), urls.Rule("block", "com/de/")]


def mixed_sources(spark: SparkSession, base: str) -> DataFrame:
    """Every reading of every document in a mix that reads no source more than twice."""
    mixed = mixing.mix(read(spark, base, "documents"), max_repetition=2.0)
    return mixed.select("doc_id", "source", "epoch", "turn")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: four-word shingles, at most four bits apart."""
    return simhash.near_duplicates(read(spark, base, "documents"), shingle=4, max_bits=4)


def judged_urls(spark: SparkSession, base: str) -> DataFrame:
    """Allow or block for every page's URL: by the rules, else by trees trained on what the rules judge."""
    return urls.judge_urls(read(spark, base, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return neighbours.search(read(spark, base, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def document_log_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """Language-model score of every document, learnt from four of five folds."""
    held_out = quality.held_out("doc_id", folds=5, fold=1)
    scored = suffixtree.score_documents(read(spark, base, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = packing.pack(read(spark, base, "documents"), capacity=2048, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document by a model trained on three of four folds of the labels."""
    docs = read(spark, base, "documents")
    model = quality.fit_quality(docs, read(spark, base, "labels"))
    scored = docs.select("doc_id", quality.held_out("doc_id").alias("held_out"), quality.quality_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def repeated_document_passages(spark: SparkSession, base: str) -> DataFrame:
    """Passages of at least 50 words that an earlier document has too, exact or with few changes."""
    return passages.repeated_passages(read(spark, base, "documents"), min_words=50, similarity=0.8).drop("digest")


def near_duplicate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Links at a cosine of 0.98 or more within each label, and the group each embedding belongs to."""
    return covertree.near_duplicate_vectors(read(spark, base, "embeddings"), least=0.98)


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every web page."""
    return webpages.extract_main_text(read(spark, base, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Token count and checksums of every document's token ids, and of the text they decode to."""
    docs = read(spark, base, "documents")
    encoded = docs.select("doc_id", wordpieces.encode("text", wordpieces.fit_lexicon(docs)).alias("ids"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(wordpieces.decode("ids").cast("binary"), 256).alias("decoded_sha256"))


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding on the 32 strongest principal components, scaled to unit variance."""
    whitened = whitening.whiten(read(spark, base, "embeddings"), scale=64, offset=1_000_000, components=32)
    return whitened.withColumn("deviation", F.expr("try_cast(deviation AS long)"))


def compressed_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Eight-part code and squared error of every embedding, and the error of all that share its label."""
    vectors = read(spark, base, "embeddings")
    books, scratch = vectorcodes.fit_codebooks(vectors, parts=8, entries=16, rounds=6, scale=4096), Scratch(spark, "codes")
    coded = scratch.save(vectorcodes.encode(vectors, books).select("vec_id", "label", "coded.*"))
    totals = scratch.save(coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
