"""Batch jobs built from the operators: segmentation, ingestion and reports."""
