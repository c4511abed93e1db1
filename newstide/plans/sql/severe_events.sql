SELECT globaleventid, actor1countrycode, actor2countrycode, goldsteinscale
FROM news_events
WHERE goldsteinscale < -5
