"""Preparation of training text: scoring, filtering, deduplication, formatting, sharding and packing.

Every operator takes and returns DataFrames and works on whole texts of any
length. ``labcat.llm.jobs`` holds the named jobs over a folder of tables.
"""
