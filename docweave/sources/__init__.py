"""Readers and writers: landing files, parser output, stage tables."""
