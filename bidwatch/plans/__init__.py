"""Bidder jobs composed from the generic operators.

Each query has a DataFrame-level function (inputs are DataFrames) and a
``(spark, data_dir)`` form that reads the tables of one folder.
"""
