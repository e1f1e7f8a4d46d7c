"""Writers: versioned keyed upserts, JDBC, JSON documents and key/value upsert logs."""
