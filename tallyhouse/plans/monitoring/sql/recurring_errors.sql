-- reads: error_log
SELECT row_number() OVER (ORDER BY occurrence_count DESC, error_code, error_category, message_preview) AS error_rank, *,
       CASE WHEN occurrence_count >= 10 AND span_days <= 7 THEN 'CRITICAL' WHEN occurrence_count >= 5 THEN 'HIGH'
            WHEN occurrence_count >= 2 THEN 'MEDIUM' ELSE 'LOW' END AS severity
FROM (
    SELECT e.error_code, error_category, left(error_message, 200) AS message_preview, count(*) AS occurrence_count,
           count(DISTINCT affected_object) AS affected_objects, min(error_time) AS first_occurrence,
           max(error_time) AS last_occurrence, last_occurrence::DATE - first_occurrence::DATE AS span_days
    FROM error_log e JOIN query_history USING (query_id)
    GROUP BY 1, 2, 3
)
QUALIFY error_rank <= 20
