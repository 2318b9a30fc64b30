"""Structured Streaming jobs that update results incrementally as junction files arrive.

Files and appended data can arrive days late and must still be processed, so no job uses a
watermark.
"""
