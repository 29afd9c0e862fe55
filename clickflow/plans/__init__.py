"""Ready-made queries: each function takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the input tables as ``<name>.parquet``. The functions only
wire tables to operators; the work lives in ``clickflow.operators`` and
``clickflow.streaming``.
"""
