SELECT * FROM trimmed
