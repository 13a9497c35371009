SELECT msno,
       strftime(played_at, '%Y%m%d')::INT AS log_date,
       count(*) FILTER (heard < 250) AS num_25,
       count(*) FILTER (heard BETWEEN 250 AND 499) AS num_50,
       count(*) FILTER (heard BETWEEN 500 AND 749) AS num_75,
       count(*) FILTER (heard BETWEEN 750 AND 984) AS num_985,
       count(*) FILTER (heard >= 985) AS num_100,
       count(DISTINCT song_id) AS num_unq,
       sum(played_ms) / 1000 AS total_secs
FROM (
    SELECT DISTINCT *, played_ms::BIGINT * 1000 // song_ms AS heard
    FROM play_events
    WHERE msno IS NOT NULL AND played_at IS NOT NULL AND played_ms >= 0 AND song_ms > 0
)
GROUP BY ALL
