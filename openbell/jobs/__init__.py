"""Batch jobs that write the study's tables.

Each job takes a session, a raw input directory and an output directory, and returns its main result
read back from storage. Jobs that share an output directory reuse each other's tables. If no output
directory is given, the job writes to a new one under ``spark.checkpoint.dir``.
"""
