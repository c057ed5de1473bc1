"""Structured Streaming versions of the batch jobs.

Each job takes a streaming DataFrame and a workspace, and resumes from its checkpoint when
restarted on the same workspace. No watermark is used, because late data must never be dropped.
"""
