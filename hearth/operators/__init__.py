"""DataFrame-to-DataFrame building blocks for household analytics."""
