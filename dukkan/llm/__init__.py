"""Preparing text for training language models: filters, deduplication, tokens, packing.

Every operator takes and returns DataFrames and keeps the columns it does not own, so they
can be chained; ``dukkan.llm.queries`` applies each to a folder of tables.  Nothing else in
the library imports this package.
"""
