SELECT * FROM states
