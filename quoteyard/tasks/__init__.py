"""Task data processing: queue messages, requests, subtasks, statuses and queue health."""
