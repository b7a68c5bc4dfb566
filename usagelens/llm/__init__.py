"""Operators that prepare text corpora for language-model training.

Documents are rows of (`doc_id`, `text`, `lang`, `source`, `n_chars`).  Every
operator takes DataFrames and column names, reads only the columns it is told
about, and returns its own columns, so further columns of the input, whatever
their names, never clash.  A null text counts as an empty one.
"""
