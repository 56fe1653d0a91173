"""Preparation of training text for language models: cleaning, de-duplication, scoring and packing.

Every operator takes a DataFrame and column names and returns a DataFrame.  The
``*_report`` and similarly named functions taking ``(spark, data_dir)`` apply an
operator to the ``documents`` (or ``conversations``) table of a folder.
"""
