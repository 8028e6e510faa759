"""Restartable end-to-end pipelines that read input paths and write timestamped outputs."""
