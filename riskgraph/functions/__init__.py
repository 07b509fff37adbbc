"""Column-level helpers: feature arrays, seeded hashes, metrics, histograms."""
