"""Weekly digests: metrics, message rendering and delivery results."""
