"""Training-data operators over text: filtering, deduplication, mixing, tokens.

Each module holds one operator as functions on DataFrames, and one query that
applies it to the tables of a folder. Nothing else in the package imports this
subpackage.
"""
