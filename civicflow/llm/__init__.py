"""Preparation of training text: page filters, language, scoring, duplicates, shards and packing.

Each module holds one operator over DataFrames and a job that applies it to a
folder of tables.  ``text_hash`` holds the shared word hashing.
"""
