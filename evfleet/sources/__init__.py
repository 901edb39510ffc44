"""Readers for landed tables and raw feed documents, and the table store."""
