"""Composite jobs: cleaning, auditing, feature building, reporting and publishing."""
