"""Readers, loaders and writers of the snapshot and survey tables."""
