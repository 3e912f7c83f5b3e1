"""Streaming jobs that keep model tables current while exports arrive."""
