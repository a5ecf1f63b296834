"""Incremental jobs that keep tables current as files and polls arrive."""
