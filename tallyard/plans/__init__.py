"""Warehouse lineage and the jobs that load, merge, build, validate and publish its tables."""
