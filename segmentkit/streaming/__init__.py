"""Structured Streaming over records that may be late, out of order or duplicated.

No watermarks are set, because late records must never be dropped.
"""
