"""Operators that turn a document corpus into language-model training data.

Each module holds one operator with its general interface and one job function taking
(spark, data_dir) that applies it to a whole table.
"""
