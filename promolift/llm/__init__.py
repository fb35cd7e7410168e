"""Operators for preparing and measuring language-model training text.

Each module holds one operator: a function from DataFrame to DataFrame that
Spark partitions, shuffles and retries, and a thin query over a folder of
tables.  Inside tasks, ``text_arrays`` works on whole Arrow batches with numpy.
"""
