"""DataFrame transformations. Each processes all collections in a single query plan."""
