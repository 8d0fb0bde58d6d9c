"""Preparation of training text: quality, language, duplicates, leaks, packing.

Every operator takes and returns DataFrames, works on whole texts, and keeps
what it gathers in memory bounded whatever the size of the corpus. ``jobs``
applies each operator to the landed tables.
"""
