"""Batch jobs that read sources, apply operators and write results. Each is safe to rerun."""
