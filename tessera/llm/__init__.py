"""Preparing text and vectors for language-model training, as Spark jobs.

Each module holds one operator; ``jobs`` applies the operators to input tables.
"""
