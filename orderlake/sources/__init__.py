"""Readers and writers: input tables, raw JSON documents, and the Parquet and JSON zones."""
