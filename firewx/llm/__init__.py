"""Operators that prepare text corpora for training language models.

Each module holds one operator as a ``DataFrame -> DataFrame`` function and,
below it, the job ``(spark, base) -> DataFrame`` that applies it to a whole
stored table.  Nothing outside this package imports it.
"""
