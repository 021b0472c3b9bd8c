"""Structured Streaming jobs that update results incrementally as messages arrive.

These jobs do not use watermarks, because late-arriving messages must never be dropped.
"""
