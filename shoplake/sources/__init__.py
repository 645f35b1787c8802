"""Landing-table readers, declared schemas and table publishing."""
