"""Structured Streaming jobs that incrementally update stored tables as records arrive.

Each `start_*` function takes its input streams from `feeds.read_input_streams` or
`feeds.create_backfill_streams` and returns running queries. Each `stream_*` entry point runs one of these jobs
as a backfill over the input tables and returns the stored result.

Facts can arrive years late and must still be processed, so no job uses a watermark. State is stored on disk in
RocksDB and all writes are idempotent, so a restart neither loses nor duplicates data.
"""
