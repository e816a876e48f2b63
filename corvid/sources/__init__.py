"""Readers and writers: project tables, text folders, delimited files, count files, models."""
