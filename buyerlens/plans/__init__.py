"""Batch jobs that chain the operators and publish their results."""
