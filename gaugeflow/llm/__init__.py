"""Operators that prepare text, vectors and chats for training language models.

Every operator takes DataFrames and column names, selects only the columns it
needs (so extra columns never clash with its own) and returns a new
DataFrame. Nothing else in the library imports this package.
"""
