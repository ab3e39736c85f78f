SELECT
    genre, count(DISTINCT v.event_id) AS plays, count(DISTINCT v.track_id) AS tracks_played,
    count(DISTINCT v.customer_id) AS listeners, count(DISTINCT e.customer_id) AS engaged_listeners
FROM (SELECT artist_id, lower(trim(unnest(genres), ' ')) AS genre FROM artists) a
JOIN tracks t ON t.artist_id = a.artist_id
JOIN {{window_events}} v ON v.track_id = t.track_id AND v.feature = 'play'
LEFT JOIN {{engaged_users}} e ON e.customer_id = v.customer_id
WHERE genre <> ''
GROUP BY genre
