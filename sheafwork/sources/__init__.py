"""Input readers, and table and file writers."""
