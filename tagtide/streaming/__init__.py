"""Structured Streaming jobs.

Each job processes the available data and stops. When rerun with the same ``work_dir``, it resumes
from its checkpoint without data loss or duplicates.
"""
