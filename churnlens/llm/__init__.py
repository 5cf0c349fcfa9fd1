"""Preparation of text corpora for training language models.

Each module holds one operator on Spark DataFrames and the job that applies it to the
`documents`, `embeddings` or `conversations` table of a data folder.
"""
