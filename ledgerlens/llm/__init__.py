"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and returns a DataFrame (or a small model), reads
only the columns it names, and treats NULL text as empty text.
"""
