"""Nearest neighbour search and graph operators over points.

A *points* DataFrame has a unique ``id bigint`` and a fixed-length ``features array<double>``.
"""
