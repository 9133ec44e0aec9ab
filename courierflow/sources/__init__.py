"""Readers and writers at the edges of the jobs: lake zones, partner feed, topic, database."""
