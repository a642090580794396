"""Parquet tables with idempotent writes, and scratch space on the cluster's shared storage."""
