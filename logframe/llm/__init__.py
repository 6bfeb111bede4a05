"""Preparing text corpora for language-model training: quality, toxicity, licences, duplicates, mixing and sharding."""
