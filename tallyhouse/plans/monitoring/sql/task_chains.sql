-- reads: task_performance
WITH RECURSIVE walks(task_name, predecessor_task, path) AS (
    SELECT task_name, predecessor_task, [task_name] FROM task_performance
    UNION ALL
    SELECT w.task_name, w.predecessor_task, list_append(path, t.predecessor_task)
    FROM walks w JOIN task_performance t ON t.task_name = path[-1] AND NOT list_contains(path, t.predecessor_task)
)
SELECT w.task_name, w.predecessor_task, if(t.predecessor_task IS NULL, top, NULL) AS root_task,
       if(t.predecessor_task IS NULL, steps, NULL) AS depth, t.predecessor_task IS NOT NULL AS is_cyclic
FROM (
    SELECT task_name, predecessor_task, arg_max(path[-1], len(path)) AS top, max(len(path)) - 1 AS steps
    FROM walks GROUP BY 1, 2
) w LEFT JOIN task_performance t ON t.task_name = top
