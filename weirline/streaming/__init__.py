"""Structured Streaming jobs that process incoming downloads and files.

None of them uses a watermark: the source backdates and corrects records years later, and late data must not be dropped.
"""
