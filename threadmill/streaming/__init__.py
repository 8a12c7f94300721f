"""Results updated incrementally with Structured Streaming.

Each stream stores its checkpoint and output under one folder, and resumes from there with
exactly-once semantics. Dumps arrive months late, so no stream sets a watermark.
"""
