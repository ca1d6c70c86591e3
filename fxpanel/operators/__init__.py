"""DataFrame-to-DataFrame steps of the panel workflow."""
