"""Intermediate job steps exposed as standalone tables, for tracing feature and score lineage.

Each step calls the same operator as its job. The accompanying constant is the equivalent DuckDB SQL query.
"""
