"""Writers for files, JDBC tables, key-value hashes and message-bus records."""
