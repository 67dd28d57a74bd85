"""lumenflow: Spark jobs for text files, click logs, labelled measurements and message streams.

Sub-packages:

- ``functions``: column expressions (word rules, click-line parsing, message parsing, formats).
- ``operators``: DataFrame-to-DataFrame steps built from those expressions.
- ``sources``: readers and writers for tables, text files and topics.
- ``streaming``: Structured Streaming jobs with checkpoints and idempotent sinks.
- ``plans``: end-to-end jobs that take ``(spark, data_dir)`` and return a DataFrame.
"""

__version__ = "0.1.0"
