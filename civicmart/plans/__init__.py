"""Models and reports: staging, the four marts and the dashboard datasets."""
