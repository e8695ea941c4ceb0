"""Read-only questions. Each takes a session and the root folder of a warehouse."""
