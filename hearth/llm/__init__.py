"""Operators that prepare text, vectors and web pages for training language models.

Every operator takes and returns DataFrames; ``hearth.llm.queries`` applies each
one to the stored tables of a data folder.
"""
