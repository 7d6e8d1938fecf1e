"""Preparing text corpora for language-model training.

Each module holds one operator on whole tables: quality rules, page text
extraction, line and near-duplicate removal, benchmark decontamination, URL
filtering, tokenisation, token files and language-model scoring.  Operators take
DataFrames and return DataFrames with their own columns only, so further columns
of the input never clash with theirs.  The job functions ``(spark, tables_dir)``
apply them to the tables ``documents``, ``pages``, ``benchmark`` and ``labels``.
"""
