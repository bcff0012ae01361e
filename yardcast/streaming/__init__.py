"""Structured Streaming jobs. Each micro-batch runs the same operators as the batch jobs.

Duplicates and corrections may arrive days late and must still be detected, so no watermark could
safely evict state. The jobs therefore keep no state on the executors and persist it in their
output tables instead.
"""
