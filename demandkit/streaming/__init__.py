"""Streaming jobs over arriving sale-line deliveries.

The jobs read the delivery files with ``readStream`` in arrival order. Spark's
state store remembers the version of each line that counts, and its file sink
appends every micro-batch's changes exactly once, so a job can stop at any
point and go on from its checkpoint.
"""
