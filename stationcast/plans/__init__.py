"""Batch jobs that read input folders and publish output folders."""
