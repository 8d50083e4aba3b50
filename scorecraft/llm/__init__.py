"""Preparation of language-model training data as Spark jobs: filtering, deduplication,
mixing, packing, scoring and search over documents, web pages and embeddings."""
