"""Incremental, restartable and streaming jobs.

Each keeps its progress in a folder below the shared checkpoint folder, so a
stopped job resumes from its record and never writes the same input twice.
"""
