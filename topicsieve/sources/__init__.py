"""Readers and writers: the catalog, text folders, score files, run outputs and versioned tables."""
