"""Structured Streaming jobs that incrementally update tables from out-of-order data.

The jobs use no watermarks: the publisher can revise past months at any time, so late data is never dropped.
State is keyed by codes and months, so it does not grow with the number of trade records.
"""
