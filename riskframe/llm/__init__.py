"""Prepare text corpora for language-model training: filter, deduplicate, decontaminate, tokenize, pack and shard.

The operators take DataFrames with a text column and, where rows are compared, an integer id. An operator that
adds columns overwrites any of the same name and preserves all others. Nothing else in riskframe imports this
subpackage.
"""
