"""Table readers, stage readers and writers, and versioned tables."""
