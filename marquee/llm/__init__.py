"""Operators that clean, score and encode the text corpus of a language model.

Each module holds one operator: functions from DataFrames to DataFrames, and a
job taking ``(spark, input_root)`` that applies it to its whole table.
"""
