"""Readers for the input tables, folders of text files and message topics."""
