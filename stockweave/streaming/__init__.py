"""Streaming queries that update tables incrementally as files arrive.

Late order lines must always be counted, so no watermark can evict state, and Spark's state store
would grow without bound. The queries keep their state in the stored tables instead: each micro-batch
is reduced to partial results, which are merged into only the affected partitions.
"""
