"""Readers, writers and stored tables for any Hadoop-compatible file system."""
