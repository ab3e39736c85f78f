SELECT
    s.customer_id, s.session_id, session_start_ts,
    count(*) AS n_actions,
    count(*) FILTER (action = 'play') AS plays,
    count(*) FILTER (action = 'skip') AS skips,
    count(DISTINCT track_id) FILTER (action = 'play') AS tracks_played,
    coalesce(sum(played_ms) FILTER (action IN ('play', 'skip') AND played_ms >= 0), 0)::BIGINT AS heard_ms
FROM (SELECT DISTINCT *, lower(trim(event_type, ' ')) AS action FROM {{merge_event_exports}}) a
JOIN {{clean_sessions}} s ON s.session_id = a.session_id AND s.customer_id IS NOT DISTINCT FROM a.customer_id
GROUP BY s.customer_id, s.session_id, session_start_ts
