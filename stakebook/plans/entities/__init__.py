"""Entity hierarchy, name matching and entity resolution for persons and companies."""
