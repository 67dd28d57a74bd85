"""Readers and writers: warehouse tables, text files, topics and result files."""
