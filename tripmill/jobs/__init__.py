"""Batch jobs that modify persisted tables: trip ingestion and warehouse maintenance."""
