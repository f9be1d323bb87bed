"""Iterative algorithms on undirected graphs.

A graph is a DataFrame of edges with node IDs `a` and `b`. Each algorithm runs to convergence and
checkpoints its state to shared scratch storage, so losing an executor costs at most one iteration.
"""
