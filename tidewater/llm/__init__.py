"""Operators that prepare training text for language models.

Every operator takes DataFrames and returns DataFrames; the functions that
take ``(spark, base_dir)`` apply one to the landed tables with production
settings. Nothing outside this package imports it.
"""
