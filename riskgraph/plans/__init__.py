"""Jobs: each reads the raw tables from a folder and returns a DataFrame.

Every job has the signature ``job(spark, data_dir)``; ``data_dir`` holds
``borrowers.parquet``, ``contact_links.parquet`` and ``split_masks.parquet``.
"""
