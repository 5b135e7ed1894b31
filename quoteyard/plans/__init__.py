"""Batch jobs that refresh a warehouse. Each is safe to rerun after an interruption."""
