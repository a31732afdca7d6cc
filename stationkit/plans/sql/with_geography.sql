SELECT * FROM geography
