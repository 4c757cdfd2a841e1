"""The refresh pipeline and related jobs, composed from the operators."""
