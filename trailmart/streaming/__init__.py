"""Structured Streaming jobs that update tables incrementally as files arrive.

Late data is never dropped, so watermarks cannot be used to bound executor state. State that grows
with traffic is stored in tables partitioned by day instead. Each micro-batch scans the partitions
it can affect, and shuffles only the stored rows that match its keys.

Every job takes a `source` directory and a `checkpoint` directory. Restarting from the same
checkpoint neither loses nor duplicates data. `files_per_batch` limits the micro-batch size. A job
processes the available files and exits, unless `every_seconds` is set to keep polling for new ones.
"""
