"""Readers and writers: input tables, raw documents and price text, stores and databases."""
