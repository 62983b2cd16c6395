"""Incremental jobs on Structured Streaming.

Each call processes the data that has arrived since the last call with the same ``out_dir``, then returns the
up-to-date result. Back-office corrections can arrive months late, so no watermarks are used: late data
is never dropped, and state is stored on disk.
"""
