SELECT actiongeo_countrycode,
       globaleventid,
       avgtone,
       rank() OVER (PARTITION BY actiongeo_countrycode ORDER BY avgtone NULLS FIRST)::INT AS rank_tone
FROM news_events
QUALIFY rank_tone = 1
