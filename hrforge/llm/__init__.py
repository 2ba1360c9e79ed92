"""Operators that prepare large text corpora for model training: personal data, page text, toxicity,
near duplicates of texts and vectors, tokenization, fingerprints, packing, licences and languages.

Each module holds one operator with a general interface; ``jobs`` applies them to the tables of a
corpus folder.
"""
