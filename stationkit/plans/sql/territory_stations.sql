SELECT * FROM enriched WHERE contains(country_name, 'United States') AND country_code <> 'US'
