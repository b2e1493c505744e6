"""Schedulable jobs: full, quality-gated and incremental loads, audits, and report publishing.

Each entry point takes the raw extract directory and the warehouse location. Without a location, the job is a dry
run that writes to a directory under ``spark.checkpoint.dir``, which is deleted when the Spark application ends.
"""
