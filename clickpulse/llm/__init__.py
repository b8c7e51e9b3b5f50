"""Preparation of text corpora for language-model training.

Each module holds one operator: filters, near-duplicate detection, secret and
licence scans, packing, tokenization and chat formatting.  Operators take and
return DataFrames; beside each stands a ready job of ``(spark, data_dir)``.
"""
