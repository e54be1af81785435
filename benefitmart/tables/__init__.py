"""Write and maintain the outputs: partitioned Parquet catalog tables, slice files and the quarantine.

Each table supports a single writer at a time. Writes are staged before they are committed, so a failed task or a lost
executor leaves existing data unchanged. Except for appends, interrupted writes are safe to retry.
"""
