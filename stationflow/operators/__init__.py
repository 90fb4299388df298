"""DataFrame-to-DataFrame jobs of the feed."""
