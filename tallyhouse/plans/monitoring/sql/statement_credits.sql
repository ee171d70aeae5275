SELECT *, total_elapsed_time / 3600000 * pow(2, coalesce(list_position(
           ['Small', 'Medium', 'Large', 'X-Large', '2X-Large', '3X-Large', '4X-Large'], warehouse_size), 0)) AS used
FROM query_history
