"""Ready-to-run jobs: each takes a session and a data folder and returns a DataFrame.

A data folder holds the raw tables as Parquet (``invoice_lines.parquet``,
``filter_sets.parquet``, ``segment_names.parquet``, ``workbook_files.parquet``). Jobs
that must persist something write below the session's shared work folder.
"""
