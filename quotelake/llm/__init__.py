"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames and the job that applies it to a folder of
tables (``documents``, ``labels``, ``embeddings``). Operators name the columns they read,
ignore all others, and state what they return for nulls, empty text and ties.
"""
