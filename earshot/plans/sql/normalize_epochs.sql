SELECT v.event_id, v.ts, e.unit, e.ts AS event_ts
FROM session_events v LEFT JOIN {{epochs}} e ON e.raw = v.ts
