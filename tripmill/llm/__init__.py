"""Preparing text for training language models: filtering, deduplicating, formatting, tokenizing and packing.

Each input row is a separate document, even if its ``doc_id`` is null or duplicated, and null text is treated
as empty. Nothing else in the library depends on this subpackage.
"""
