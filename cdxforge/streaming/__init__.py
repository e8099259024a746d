"""Structured Streaming jobs: keeping the export current while index files arrive."""
