SELECT actor_origen,
       count(*) FILTER (actor2type1code = 'GOV') AS gov,
       count(*) FILTER (actor2type1code = 'MIL') AS mil,
       count(*) FILTER (actor2type1code = 'REB') AS reb,
       count(*) FILTER (actor2type1code = 'OPP') AS opp,
       count(*) FILTER (actor2type1code = 'COP') AS cop,
       count(*) FILTER (actor2type1code = 'MED') AS med,
       count(*) FILTER (actor2type1code = 'BUS') AS bus,
       count(*) FILTER (actor2type1code = 'CVL') AS cvl,
       count(*) FILTER (actor2type1code = 'NGO') AS ngo
FROM unnest(['GOV', 'MIL', 'REB', 'OPP', 'COP', 'MED', 'BUS', 'CVL', 'NGO']) AS roles (actor_origen)
LEFT JOIN news_events ON actor1type1code = actor_origen
GROUP BY ALL
