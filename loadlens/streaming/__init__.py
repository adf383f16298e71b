"""The reports kept up to date while a load test is still running."""
