"""DataFrame-in, DataFrame-out operators of the load: filters, normalisers, resolvers, merges."""
