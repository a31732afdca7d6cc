SELECT * FROM monthly_climate
