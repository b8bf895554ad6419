"""Batch jobs that write to a warehouse. Each job is atomic per commit and safe to rerun."""
