"""Maintenance jobs: member count sampling, presence checks and data retention."""
