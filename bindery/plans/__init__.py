"""Jobs for the book domain, with one subpackage per area.

Each area has DataFrame transformation modules, a ``queries`` module that runs them over an exported folder
of Parquet tables, and a ``sql`` module with equivalent DuckDB reference queries for the tests.
"""
