"""Multi-stage jobs that read and write zone tables."""
