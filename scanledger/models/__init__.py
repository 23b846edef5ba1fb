"""Models trained on the catalog. Results are deterministic for the same input rows, regardless of partitioning."""
