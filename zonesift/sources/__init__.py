"""Input table schemas, built-in character pairs, and storage for job state."""
