"""Data sources and sinks: explicit schemas, Kafka topics, tables and file storage."""
