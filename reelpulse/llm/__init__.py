"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a DataFrame function, and a ``run_``
function that applies it to the tables of a folder."""
