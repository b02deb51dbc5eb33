"""Batch jobs that write to a warehouse or a topic."""
