"""Reading landed tables and parsing their JSON with fixed read schemas."""
