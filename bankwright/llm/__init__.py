"""Operators that prepare text for training language models.

Every operator takes and returns DataFrames and works on whole tables and
whole texts.  ``queries`` applies each one to the tables of a folder.
"""
