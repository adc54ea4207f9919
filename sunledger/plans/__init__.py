"""Batch jobs that read stored inputs, apply operators and write the outputs."""
