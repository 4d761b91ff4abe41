"""Writers for reports, stored tables and intermediate results."""
