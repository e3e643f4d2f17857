"""Operators for preparing text corpora to train language models on.

Each module holds one operator with its own interface, and a function ``(spark, folder)`` that
applies it to the tables of a folder. Words are runs of characters other than ASCII white space.
"""
