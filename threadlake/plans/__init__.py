"""End-to-end jobs.

Each job takes a session and a dataset root (a folder with one Parquet file per
table), runs one piece of archive work and returns its result as a DataFrame.
Jobs with side outputs (TSV, JSON lines, tables, quarantine folders) write them
under ``out``, which defaults to a fresh folder below the session's shared
``spark.checkpoint.dir``.
"""
