"""Writers for folders, catalog tables and merge (upsert) tables."""
