"""Corpus preparation for language model training: cleaning, deduplication, mixing and tokenisation.

The operators take a documents DataFrame with an integer ``doc_id`` and a string ``text`` column. Unless
documented otherwise, null text is treated as empty, empty input gives empty output, other columns pass
through, and an output column overwrites any input column of the same name.
"""
