"""DataFrame-to-DataFrame operators over the store tables."""
