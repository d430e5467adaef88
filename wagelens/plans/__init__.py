"""Runnable jobs and reports: each reads the input tables from a folder.

Every public function here takes ``(spark, folder)``, reads the Parquet tables it
needs from ``folder`` and returns a DataFrame (jobs that write tables also take
an output location, defaulting to a fresh folder under the checkpoint root).
"""
