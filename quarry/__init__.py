"""quarry: feature engineering, validation, modelling and evaluation jobs on Spark DataFrames.

The package takes raw tables (click logs, sensor panels, sales, sessions, GPS traces, meter readings,
frames) through profiling, cleaning, feature building, splitting, model fitting and scoring. Every job is a
composition of DataFrame / SQL / MLlib / Structured Streaming operations so that Catalyst plans it and
the work scales with the cluster.

Layout:
    sources/    declared schemas, readers and sinks
    functions/  column expressions (moments, calendar, geohash, digamma, text)
    operators/  reusable DataFrame -> DataFrame operators
    plans/      the domain jobs, one function per job taking (spark, data_dir)
    streaming/  Structured Streaming jobs
"""

__version__ = "0.1.0"
