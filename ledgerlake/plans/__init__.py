"""Batch jobs that modify a data lake. Each can be safely rerun after an interruption."""
