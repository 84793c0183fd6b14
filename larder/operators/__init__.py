"""DataFrame -> DataFrame operators over the plant tables."""
