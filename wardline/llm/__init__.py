"""Training-data operators: deduplication, decontamination, safety scans and mixing.

Every operator takes DataFrames and returns DataFrames. Intermediate tables go to
the shared folder of the session (``spark.checkpoint.dir``), never to a local disk.
"""
