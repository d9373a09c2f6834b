SELECT CountryCode, CountryName, Continent FROM geography_feed
