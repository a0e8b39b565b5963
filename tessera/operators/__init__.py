"""DataFrame-to-DataFrame operators by domain: web, trips, sports, customers, models, vectors,
retrieval, inference and exact quantiles."""
