"""Transformations from DataFrames to DataFrames. Times are arguments; nothing here reads a clock.

Most are lazy. Some run jobs as they are called, to find the hot keys of a large join or to write an intermediate
table that is needed more than once.
"""
