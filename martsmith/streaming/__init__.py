"""Structured Streaming versions of the incremental jobs. Unlike high-water mark loads, they keep late-arriving rows.

Each job monitors an input folder for new files and checkpoints its progress in its output folder, so
restarting it with the same folders resumes without data loss or duplicates.
"""
