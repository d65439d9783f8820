"""Composite jobs over the cubes: the product, built from the operators.

Each module holds pure DataFrame builders (DataFrames in, DataFrame out) and job
functions ``job(spark, tables_dir)`` that read the named tables of an input folder
and return the job's result. Where DuckDB SQL states the same result, it sits beside
the job as a constant ending in ``_SQL``; the tests compare the two.
"""
