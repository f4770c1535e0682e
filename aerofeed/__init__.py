"""Spark jobs for a paged airport feed.

Pages of a JSON airport API arrive on a message topic.  The jobs here parse
and flatten them, load each airport id once into a stored table, keep
streaming counts current, audit the feed and the table, and compute the
dashboard panels over the stored table.
"""

__version__ = "0.1.0"
