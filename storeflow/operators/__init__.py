"""Table builders: landed rows in, flat table rows out. All lazy; nothing here writes."""
