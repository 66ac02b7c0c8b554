"""Sources and sinks: files, topics (Kafka or Parquet file topics) and landed CSV."""
