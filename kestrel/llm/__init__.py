"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames.  The job functions take
``(spark, data_dir)`` and apply an operator to a whole table.
"""
