"""Live queries over the archive and incremental jobs over the tables."""
