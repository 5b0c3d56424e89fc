"""Operators that turn raw text tables into training data for language models.

Every operator is a function over DataFrames with its own module; the jobs
that apply one to a whole input table take ``(spark, data_dir)``.  Nothing
else in the library depends on this package.
"""
