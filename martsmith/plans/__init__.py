"""Models and jobs for each shop, composed from the operators.

Models are functions from DataFrames to a DataFrame. Jobs take directories and write tables. Each package's
``queries`` module runs a model or job on a directory of source tables: ``query(spark, data_dir) -> DataFrame``.
"""
