"""Transformations from DataFrames to DataFrames, shared by batch jobs and streams.

Operators read and write no tables and never look at the clock: "now" is always an `as_of` argument.
The few that use an intermediate result several times checkpoint it, and so start work when called.
"""
