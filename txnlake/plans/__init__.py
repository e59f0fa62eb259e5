"""Idempotent batch jobs that read, write and report. An interrupted job can be rerun without duplicating data."""
