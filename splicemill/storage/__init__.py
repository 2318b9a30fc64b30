"""Storage layer: text exports, versioned runs, batch-updated tables and scratch space."""
