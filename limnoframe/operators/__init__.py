"""DataFrame operators keyed by site."""
