"""DataFrame transformations. Each processes all symbols at once and can be chained with `transform`."""
