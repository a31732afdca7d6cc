SELECT * FROM inventory
