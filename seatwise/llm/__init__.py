"""Operators for large text and embedding corpora: token packing, licence
scans, quality scores and rules, duplicate removal, token files, subword
encoding and language-model scores.

Every operator takes and returns Spark DataFrames; :mod:`seatwise.llm.jobs`
applies them with production parameters to a folder of tables.
"""
