SELECT stream_id, database_name || '.' || schema_name || '.' || stream_name AS stream_name, is_stale, stale_after,
       date_diff('hour', TIMESTAMP '2025-06-26 23:00:00', date_trunc('hour', stale_after)) AS hours_until_stale,
       CASE WHEN is_stale OR stale_after <= TIMESTAMP '2025-06-26 23:00:00' THEN 'STALE'
            WHEN stale_after IS NULL THEN 'UNKNOWN'
            WHEN stale_after < TIMESTAMP '2025-06-27 23:00:00' THEN 'EXPIRING' ELSE 'HEALTHY' END AS stream_status
FROM change_streams
WHERE deleted_at IS NULL
