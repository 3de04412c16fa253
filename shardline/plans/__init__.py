"""End-to-end jobs: corpus preparation and embedding."""
