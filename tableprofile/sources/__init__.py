"""Inputs and stored copies: CSV text and files, Parquet."""
