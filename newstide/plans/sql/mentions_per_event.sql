SELECT e.globaleventid, e.actor1countrycode, e.actor2countrycode, count(m.globaleventid) AS total_mentions
FROM news_events AS e
LEFT JOIN news_mentions AS m ON m.globaleventid = e.globaleventid
GROUP BY ALL
