"""Preparing text corpora for language-model training: filtering, deduplication,
decontamination, tokenizing, packing, archiving and vector search."""
