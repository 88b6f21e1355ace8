"""Training-data operators: token files, personal data, toxicity, duplicates,
benchmark overlap, packing, nearest vectors and token totals.

Every operator takes DataFrames and the names of the columns it uses; other
columns are ignored, so extra columns cannot clash with an operator's own.
"""
