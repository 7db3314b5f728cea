"""Contract searches and their underlying status rollups."""
