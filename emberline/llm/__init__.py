"""Text corpus preparation for language model training.

The operators take and return DataFrames. ``queries`` applies each of them to the tables at a
given location. Nothing else in the library depends on this package.
"""
