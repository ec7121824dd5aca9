"""Graph analysis on plain DataFrames.

`Graph` holds vertices and edges with their attributes. The algorithms operate on its *links*: a
materialized edge table with one row per `src` and `dst`, and the parallel edge count in `weight`.
Iterative algorithms expect bigint ids; use `number_vertices` to generate them for other id types.
"""
