"""Readers for previously fetched files and payloads. All readers use explicit schemas and make no network calls.

Text formats are parsed from a DataFrame of lines (file_path, line_id, line_text), which `lines.FileSelector.lines`
reads from plain or gzip files.
"""
