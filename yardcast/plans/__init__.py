"""Job definitions: functions that take a session and an input directory and return a DataFrame.

Jobs that write output accept ``out_dir``, defaulting to a new directory under
``spark.checkpoint.dir``. The ``sql`` directory has plain SQL equivalents of most results.
"""
