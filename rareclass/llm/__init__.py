"""Preparing text corpora for language-model training.

Token counts, near-duplicate and repeated-passage removal, quality and toxicity
classifiers, benchmark decontamination, main-text extraction and sequence packing. Each
module holds one operator on DataFrames; ``jobs`` applies them to whole tables.
"""
