"""Batch jobs, one module per business area."""
