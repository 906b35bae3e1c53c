"""Utilities for small files and intermediate results on the cluster's shared storage."""
