"""Structured Streaming jobs that keep daily per-member tables up to date as
transaction and login files arrive."""
