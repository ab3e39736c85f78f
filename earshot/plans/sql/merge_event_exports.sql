SELECT event_id, session_id, customer_id, track_id, event_type, e.ts AS event_ts, played_ms,
       player.play_source AS play_source, 'current' AS origin
FROM session_events v LEFT JOIN {{epochs}} e ON e.raw = v.ts
UNION ALL
SELECT event_id, session_id, customer_id, track_id, event_type, make_timestamp(epoch_us(started_at)),
       CASE WHEN regexp_full_match(played_ms, '[0-9]+') THEN TRY_CAST(played_ms AS INTEGER) END,
       play_source, 'archive'
FROM archived_events a
WHERE NOT EXISTS (SELECT 1 FROM session_events v WHERE v.event_id = a.event_id)
