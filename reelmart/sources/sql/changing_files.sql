SELECT * FROM drifted_files
