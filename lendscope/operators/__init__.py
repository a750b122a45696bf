"""DataFrame -> DataFrame transforms, grouped by concern."""
