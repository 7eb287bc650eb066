-- The cells and days that get a forecast, with their true count and that of the last known week.
WITH daily AS (
    SELECT cell_id, event_ts::DATE AS day, count(*) AS records
    FROM cdr_history
    WHERE cell_id <> 'inconnu'
    GROUP BY ALL
), wanted AS (
    SELECT cell_id, unnest(range(14))::INTEGER AS ahead
    FROM (SELECT DISTINCT cell_id FROM daily WHERE day BETWEEN '2023-10-01' AND '2023-12-19')
)
SELECT wanted.cell_id, DATE '2023-12-20' + ahead AS traffic_date,
       coalesce(later.records, 0) AS actual, coalesce(earlier.records, 0) AS baseline
FROM wanted
LEFT JOIN daily AS later ON later.cell_id = wanted.cell_id AND later.day = DATE '2023-12-20' + ahead
LEFT JOIN daily AS earlier
       ON earlier.cell_id = wanted.cell_id AND earlier.day = DATE '2023-12-13' + ahead % 7
