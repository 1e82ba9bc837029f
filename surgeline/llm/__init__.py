"""Operators that turn crawled text into training data for language models.

Each module holds one operator as a function of DataFrames; :mod:`surgeline.llm.jobs` applies
them to tables read from a folder.
"""
