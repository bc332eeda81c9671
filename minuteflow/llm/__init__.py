"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a function from DataFrames to a DataFrame, and a job
`(spark, base_dir)` that applies it with production parameters to its whole table
(`documents`, `pages` or `embeddings` as parquet under `base_dir`).
"""
