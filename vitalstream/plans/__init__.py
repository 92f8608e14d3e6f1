"""Jobs: each takes a session and a folder of tables and returns its result DataFrame."""
