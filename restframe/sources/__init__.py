"""Page sources: live APIs, recorded traffic, the ``rest`` data source, and files."""
