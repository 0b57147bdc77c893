"""Batch jobs that read feeds and write tables. Every job is safe to rerun after an interruption."""
