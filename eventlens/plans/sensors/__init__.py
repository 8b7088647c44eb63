"""Temperature sensor jobs: minimum readings and health monitoring."""
