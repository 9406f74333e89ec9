"""Where data comes from and goes to: declared schemas, landing folders and stored tables."""
