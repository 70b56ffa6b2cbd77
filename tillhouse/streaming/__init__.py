"""Structured Streaming jobs that ingest files from landing directories.

Source rows can arrive months late, so there is no watermark by default: results are exact regardless
of lateness, and state is stored on disk in RocksDB. Every job numbers its writes by micro-batch,
so it can be stopped at any point and resumed from its checkpoint without data loss or duplicates.
"""
