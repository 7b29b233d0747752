"""Preparation of training text and embeddings: tokens, labels, duplicates, packing.

Every operator is a function of DataFrames with an interface of its own; the
``*_report`` function beside it applies the operator to a whole table of a
folder and returns one flat row per document or vector. Nothing outside this
package imports it.
"""
