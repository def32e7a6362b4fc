"""Ready-made jobs: each function takes a session and the folder holding the
event's tables and returns the result DataFrame (lazily; nothing runs until
the caller acts on it)."""
