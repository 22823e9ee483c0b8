"""Ingestion from source systems through the landing zone into the raw layer."""
