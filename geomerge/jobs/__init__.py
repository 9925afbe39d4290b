"""Batch jobs that load input data and publish layers."""
