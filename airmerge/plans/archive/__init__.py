"""Archive inventory and data quality jobs."""
