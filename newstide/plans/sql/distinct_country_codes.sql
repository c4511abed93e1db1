SELECT DISTINCT actiongeo_countrycode FROM news_events
