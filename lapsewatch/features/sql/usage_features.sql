SELECT msno,
       sum(num_100)::BIGINT AS total_songs_completed,
       sum(num_985)::BIGINT AS total_songs_985_completed,
       sum(total_secs) AS total_secs_played,
       sum(num_unq)::BIGINT AS total_unique_songs,
       count(log_date) AS listening_day_count
FROM user_logs
GROUP BY msno
