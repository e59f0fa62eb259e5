SELECT * FROM file_types
