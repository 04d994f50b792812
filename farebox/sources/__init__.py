"""Readers and loaders: landing listings, monthly files, zone seed, raw table."""
