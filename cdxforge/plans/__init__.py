"""Composed jobs: the export and the reports built around it."""
