"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general DataFrame interface and, at its
end, a job that applies it to the tables of a folder.  Nothing else in the
library imports this package.
"""
