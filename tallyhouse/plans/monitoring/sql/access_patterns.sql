SELECT start_time::DATE AS access_date, user_name, role_name, count(*) AS query_count,
       string_agg(DISTINCT query_type, ', ' ORDER BY query_type) AS query_types,
       count(DISTINCT (database_name, schema_name)) FILTER (database_name || schema_name IS NOT NULL)
           AS schemas_accessed,
       sum(bytes_scanned)::BIGINT AS bytes_scanned, min(start_time) AS first_access, max(start_time) AS last_access,
       CASE WHEN bool_or(regexp_matches(query_type, 'DELETE|DROP')) THEN 'DESTRUCTIVE'
            WHEN bool_or(regexp_matches(query_type, 'UPDATE|INSERT|MERGE')) THEN 'WRITE' ELSE 'READ_ONLY'
       END AS access_pattern,
       CASE WHEN first_access::TIME < TIME '06:00:00' OR last_access::TIME >= TIME '23:00:00' THEN 'OFF_HOURS'
            WHEN query_count > 1000 THEN 'HIGH_VOLUME' ELSE 'NORMAL' END AS activity_flag,
       CASE WHEN contains(role_name, 'ADMIN') THEN 'ADMIN' WHEN regexp_matches(role_name, 'DEVELOPER|WRITE')
            THEN 'DEVELOPER' ELSE 'READ_ONLY' END AS permission_level
FROM query_history
GROUP BY 1, 2, 3
