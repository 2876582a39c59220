"""Batch jobs that chain operators and store each stage in a workspace."""
