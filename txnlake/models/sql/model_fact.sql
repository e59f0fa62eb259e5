SELECT * EXCLUDE (derived, copies), derived.* FROM facts
