"""Readers and writers: the listing feed, training lines and dictionaries."""
