"""The named jobs.

Each job exists twice: as a DataFrame function that takes its input
DataFrames and parameters, and as ``run_<job>(spark, tables_dir)`` that reads
the input tables from a folder and returns the result DataFrame without
triggering it.
"""
