"""Readers and writers: input tables, mail and text corpora, labeled lines, models."""
