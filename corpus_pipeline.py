"""Training corpus from raw documents: filter, deduplicate, mix and pack.

Each stage takes (spark, docs, base_dir) and returns a DataFrame that is written as Parquet and read
again as the next stage's docs. All stages but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.llm import mixing, packing, passages, quality, simhash
from scorecraft.llm.tables import Scratch, read


def keep_good_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the classifier, trained on `labels`, scores 0.7 or more; all of them if no label says which are good."""
    model = quality.fit_quality(docs, read(spark, base, "labels"))
    if not model.documents:
        return docs
    return docs.where(quality.quality_score(model, F.col("text")) >= 0.7)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group whose fingerprints differ in at most four bits."""
    return simhash.keep_one(docs, shingle=4, max_bits=4)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without the passages of 50 words or more that an earlier one has."""
    return passages.remove_repeats(docs, min_words=50, similarity=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Every document at least once, those of small sources up to twice, in the order of the mix.

    Packing follows the order of rows, so the readings of a document stay apart.
    """
    mixed = mixing.mix(docs, max_repetition=2.0)
    order = [F.col(f"`{c}`") for c in mixed.columns[-2:]]
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order).select(*[F.col(f"`{c}`") for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of every piece of every document and its place in sequences of 2048 tokens."""
    return packing.pack(docs, capacity=2048, end_id=1)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over `documents`; each result is written to the shared checkpoint folder."""
    scratch, docs = Scratch(spark, "corpus"), read(spark, base, "documents")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, base))
    return docs
