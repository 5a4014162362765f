"""Batch jobs that compose operators, write outputs once, and are safe to rerun if interrupted."""
