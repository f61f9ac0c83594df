"""Batch jobs that update the store or publish results. Each is safe to rerun after a failure."""
