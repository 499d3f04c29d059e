"""Structured Streaming versions of the ingestion, demand, status and scoring jobs."""
