"""Preparation of text corpora for language-model training: cleaning, deduplication,
tokenizing, mixing, packing and archiving, as Spark jobs over a table of documents."""
