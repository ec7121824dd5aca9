"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with a bigint `doc_id` and a string `text`. They read only
the columns they specify, so extra columns never cause name conflicts. Empty input produces an
empty result. Nothing else in the library depends on this package.
"""
