"""Jobs that read a folder of input tables, write their output and return either that output or a summary.

Every job is safe to rerun after an interruption. If the caller gives no output location, output goes to a
new folder under `spark.checkpoint.dir`.
"""
