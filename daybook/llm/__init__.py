"""Training data preparation for language models.

Every operator takes DataFrames, reads only the specified columns, and returns a
DataFrame. Nothing else in the library depends on this subpackage.
"""
