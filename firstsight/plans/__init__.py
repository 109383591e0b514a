"""Build scan plans from rules and configuration."""
