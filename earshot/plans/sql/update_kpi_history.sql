-- One run over all the files ends where the five daily runs do.
SELECT * REPLACE (1 AS run_number) FROM {{daily_kpi_refresh}} history WHERE history.run_number = 5
