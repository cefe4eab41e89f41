"""Warehouse plans: ingest, stage, mart, quality, imputation and panel regression."""
