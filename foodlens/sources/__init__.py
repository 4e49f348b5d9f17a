"""Input schemas, readers, writers and the versioned upsert store."""
