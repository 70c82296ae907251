"""MLlib models: the soft-voting ensemble and its members."""
