"""DataFrame-to-DataFrame transforms that trigger no action."""
