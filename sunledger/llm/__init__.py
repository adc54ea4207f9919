"""Operators that turn a raw text corpus into training data for language models.

They deduplicate, filter, scan, mix, format and tokenize. The rest of the library does not depend
on this package.
"""
