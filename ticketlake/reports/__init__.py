"""Batch service reports for all clients, plus browsing and export of the underlying tickets."""
