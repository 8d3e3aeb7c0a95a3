"""Composite jobs: the member feature build, the nightly run and the backfill."""
