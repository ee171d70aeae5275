SELECT *, epoch_us(start_time) AS start_us, start_us + 1000 * greatest(total_elapsed_time, 0) AS end_us
FROM query_history
