"""Structured Streaming jobs that keep tables up to date between nightly builds.

These jobs do not use watermarks. Events can arrive months late and duplicates weeks later, and a
single future-dated event would advance the watermark past all other events. State is therefore
retained indefinitely, so each state entry is kept small.
"""
