"""Packet data sources: Kafka topics, capture files and directories of Parquet tables."""
