"""Batch jobs that read from and write to the stores, and are safe to rerun if interrupted."""
