"""Preparation of text corpora for model training: quality, duplicates, mixing, output files."""
