"""Composite jobs: refined-table builds, ingestion runs and lake queries."""
