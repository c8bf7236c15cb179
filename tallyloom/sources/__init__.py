"""Readers for the table folder and for plain text files."""
