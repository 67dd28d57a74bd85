"""Preparing text for language-model training: extraction, filtering, deduplication, tokens.

Every operator takes DataFrames and column names and returns a DataFrame. The jobs in
``lumenflow.llm.jobs`` apply them to tables in a data folder.
"""
