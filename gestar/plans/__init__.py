"""Composed jobs: history builds, report jobs and the per-query entry points."""
