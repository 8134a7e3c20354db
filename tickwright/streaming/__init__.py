"""Structured Streaming jobs for live quotes and ticks.

Each job stores its tables and checkpoint in one folder, and resumes from it without data loss or duplicates. Results
do not depend on micro-batch boundaries or order, so no rows are dropped by a watermark.
"""
