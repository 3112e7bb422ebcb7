"""Structured Streaming jobs over temperature uploads and alarms.

Every job reads a folder with a declared schema (never inferred), keeps its progress
and state in a checkpoint folder, and writes with an exactly-once file sink, so a
stopped job restarts from its last committed batch with nothing lost or written twice.
"""
