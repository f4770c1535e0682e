"""Queries over the stored table, the topic and the API log, and the jobs
that run them on a folder of tables."""
