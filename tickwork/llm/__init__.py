"""Preparation of text, pages, conversations and vectors for training language models.

Every module offers one operation on DataFrames with an interface of its own, and one
function ``(spark, folder)`` that applies it to a table in ``folder``.
"""
