"""Preparation of language-model training data: cleaning, deduplication, decontamination,
tokenization and packing of document corpora, as Spark jobs."""
