"""Column functions for text, JSON, requests, bodies, URLs, markup and images."""
