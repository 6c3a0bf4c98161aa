"""Structured Streaming jobs that keep stored tables up to date.

The jobs never drop late data, and their results do not depend on arrival order or micro-batch boundaries.
"""
