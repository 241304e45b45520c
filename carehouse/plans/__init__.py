"""Batch jobs: CSV ingestion, staging, warehouse load, reports, export and synthetic data."""
