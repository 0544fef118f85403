"""Reading input tables and CSV uploads; exporting results."""
