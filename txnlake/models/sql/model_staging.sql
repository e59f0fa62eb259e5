SELECT * EXCLUDE (derived, copies) FROM staged
