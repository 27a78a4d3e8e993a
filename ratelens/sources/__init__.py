"""Readers and writers: raw tables, delimited text files and the keyed merge table."""
