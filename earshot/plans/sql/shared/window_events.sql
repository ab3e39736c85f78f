-- The player events in the analysis window, with the cleaned name of their action.
SELECT v.*, lower(trim(v.event_type, ' ')) AS feature
FROM session_events v
JOIN {{epochs}} e ON e.raw = v.ts
WHERE e.ts::DATE BETWEEN DATE '2025-07-01' AND DATE '2025-08-31'
