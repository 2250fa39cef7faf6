"""Inputs and outputs: raw tables, the property graph, CSV snapshots, the warehouse."""
