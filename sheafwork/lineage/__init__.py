"""Transitive lineage queries over folders, derivations and conditional attributes."""
