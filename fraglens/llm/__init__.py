"""Operators that prepare web-scale text for training language models.

Each module holds one operator with its own interface, and a function of
(spark, base) that applies it to the stored tables with production settings.
"""
