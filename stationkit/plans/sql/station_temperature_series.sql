SELECT station_id, name, element, date, element_value FROM temps
