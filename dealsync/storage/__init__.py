"""Storage for state persisted between job runs and for published output files."""
