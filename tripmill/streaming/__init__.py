"""Structured Streaming jobs that incrementally update output tables and can be stopped and resumed at any point.

Late trips and events are always accepted, so there are no watermarks. Each job keeps its state either in its
tables or in Spark's RocksDB state store, on executor disks and in the checkpoint.
"""
