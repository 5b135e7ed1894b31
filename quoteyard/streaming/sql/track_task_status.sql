-- uses: task_status
SELECT * FROM task_status
