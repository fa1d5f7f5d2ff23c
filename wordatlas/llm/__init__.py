"""Prepare text corpora for language model training: filter, deduplicate, mix and shard.

Operators that annotate rows return all input columns plus their own. An input column with the same
name as an added column is overwritten; all other columns pass through unchanged.
"""
