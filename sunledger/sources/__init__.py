"""Readers and writers for input tables, raw files, stores and published outputs."""
