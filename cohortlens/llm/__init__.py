"""Preparing text corpora for language-model training on Spark.

Each module holds one operator: a general function over DataFrames with its own
parameters, and a function of (spark, data_dir) that applies it to a whole table.
"""
