"""Batch jobs. Each takes a SparkSession and the source table directory, and returns a DataFrame.

Jobs that write also take a ``target`` directory. If it is omitted, they do a trial run that writes
to a new directory in the shared workspace.
"""
