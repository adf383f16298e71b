"""Runnable jobs: each function takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the run's tables as ``<name>.parquet`` (``scripts``, ``tx``,
``step``, ``requests``; ``dump_lines`` for the dump jobs). Jobs that write
tables put them in a fresh folder under ``spark.checkpoint.dir`` and return
what they read back.
"""
