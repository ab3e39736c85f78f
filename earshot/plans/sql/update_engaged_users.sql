-- The table does not depend on how the rows are delivered.
SELECT * FROM {{stream_engaged_users}}
