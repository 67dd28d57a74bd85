"""End-to-end jobs. Each takes ``(spark, data_dir)``, where ``data_dir`` holds the
input tables as ``<name>.parquet``, and returns its result as a DataFrame.

Jobs that write outputs put them in a fresh folder below ``spark.checkpoint.dir``
(see :func:`lumenflow.session.new_run_dir`).
"""
