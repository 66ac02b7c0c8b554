"""plantstream: sensor telemetry on Spark.

Publishes table rows as keyed JSON messages (Kafka or a Parquet "file topic"),
reads topics back as bounded tables or streams, decodes and cleans readings,
explores them (profiles, summaries, frequencies, histograms, correlations,
outliers, time-series features) and keeps windowed and running statistics with
Structured Streaming.  Every operator is a plain function over DataFrames so
Catalyst plans, prunes and pushes down the whole pipeline.
"""

__version__ = "0.1.0"
