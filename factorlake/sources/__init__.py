"""Readers and writers: Parquet tables and stores, filing documents, directories, price files and CSV."""
