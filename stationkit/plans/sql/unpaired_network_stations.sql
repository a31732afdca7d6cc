SELECT * FROM network_unpaired
