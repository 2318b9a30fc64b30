"""Models trained on junction counts. Each is seeded, so results are reproducible."""
