"""Multi-stage jobs and the per-query entry functions."""
