"""Readers: source tables, the change log (batch, file stream or Kafka) and the JSON lake."""
