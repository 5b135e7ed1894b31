"""Prepare text corpora for training language models: filter, deduplicate, mix, pack and store."""
