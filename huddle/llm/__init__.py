"""Operators that prepare text and vectors for language-model training.

Each module holds one operator with a general interface on DataFrames and, at
its end, the job that runs it with production settings over a data folder.
Python code runs only inside Spark tasks, on Arrow batches of bounded size;
Spark partitions, shuffles and recovers the work.
"""
