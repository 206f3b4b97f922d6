"""Readers: staged warehouse tables, raw feeds, CSV shards and JDBC tables."""
