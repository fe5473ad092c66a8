"""Preparation of language-model training data on Spark.

One module per operator. Operators take and return DataFrames and keep their
real outputs (texts, spans, token pieces, archives); ``queries`` applies each
of them to a whole table and derives compact, comparable columns.
"""
