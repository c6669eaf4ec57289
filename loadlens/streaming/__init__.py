"""Structured Streaming versions of the audit and the retail counts.

Streams are aggregated without a watermark: no row is ever dropped for arriving late,
and state is kept at the grain of the result (one entry per batch, customer or product
and day). Results go to snapshot sinks that hold one row per key.
"""
