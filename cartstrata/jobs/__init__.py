"""Batch jobs that load, build, edit and publish lake tables."""
