SELECT * EXCLUDE (derived) FROM facts
