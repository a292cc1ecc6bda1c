"""Readers and writers: Parquet tables, mail, workbooks, messages, databases, CSV and the catalog."""
