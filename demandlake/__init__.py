"""demandlake: Spark jobs for hourly rental-car demand.

The package turns a dirty hourly demand feed (readings per station and hour,
plus uploaded CSV correction files) into curated tables, yearly reports,
data-quality profiles, statistical tests, forecasts and models. Every job is
a Spark DataFrame plan: scans prune columns, aggregations combine map-side,
and the few steps that need Python (ARIMA, the neural network, Ward merges)
run on Arrow batches inside Spark tasks.

Layout:
    sources/    declared schemas, table readers and writers, upload parsing
    functions/  column expressions: timestamp validation, bands, labels, p-values
    operators/  reusable DataFrame operators: versioning, ranking, profiling,
                interpolation, resampling, statistics, models
    plans/      the named jobs, each a function of (spark, data_root, ...)
    streaming/  Structured Streaming ingestion and incrementally kept aggregates
"""

__version__ = "0.1.0"
