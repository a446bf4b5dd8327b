"""DataFrame transformations for the silver and golden layers."""
