"""Readers for the pipeline's inputs: tables, delimited files and archives."""
