"""Structured Streaming jobs. Each monitors an input directory and maintains a table in its own output directory.

Spark's state store is used only where a watermark bounds the state. Jobs that must accept arbitrarily
late data would grow it without limit, so they keep state in their date-partitioned table instead, and each
micro-batch reads only the affected partitions. All jobs resume after a restart without losing or duplicating rows.
"""
