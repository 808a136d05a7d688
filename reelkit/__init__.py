"""reelkit: Spark jobs that clean, profile and reconcile messy film sources.

The package is a set of DataFrame-to-DataFrame operators (``operators``),
column expressions (``functions``), readers and writers (``sources``),
batch jobs composed from them (``plans``) and Structured Streaming jobs
(``streaming``).  Everything runs as Spark SQL expressions, joins,
aggregations and windows; no per-row Python runs on the hot path.
"""

__version__ = "0.1.0"
