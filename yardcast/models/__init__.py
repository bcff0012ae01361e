"""Models that forecast yards gained, trained, stored and applied by Spark jobs.

Spark shards the examples, runs the epochs, aggregates the results and scores the plays. Per-batch
computation within a task uses NumPy.
"""
