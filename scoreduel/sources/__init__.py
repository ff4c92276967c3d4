"""Readers and writers: delimited files, ZIP archives, Parquet stores, the catalog and databases."""
