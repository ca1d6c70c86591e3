"""MLlib direction models, their storage and per-round curves."""
