"""Data quality audits that show curators dropped or incorrect data in a refresh, and who to contact."""
