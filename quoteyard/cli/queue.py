"""Commands that enqueue tasks, process them and run streaming jobs over the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quoteyard.cli.options import (
    RESPONSE_OPTIONS,
    NOW_OPTION,
    TARGET_OPTIONS,
    URL_OPTIONS,
    Command,
    Invocation,
    UsageError,
    assignment,
    flag,
    option,
)
from quoteyard.operators.grouping import union_by_name
from quoteyard.plans import task_tables
from quoteyard.plans.submission import submit_request
from quoteyard.schemas import (
    DELIVERIES,
    DIVIDEND_PAGES,
    FEED_RESPONSES,
    MESSAGES,
    TASK_EVENTS,
)
from quoteyard.sources.data_folder import FILES_PER_BATCH
from quoteyard.spec import TableSpec
from quoteyard.streaming import market_data, queue_watch, task_tracking, topics, worker
from quoteyard.streaming.runner import Runner
from quoteyard.tasks.messages import FRONT_TOPIC, TASKS_TOPIC

# Maps each streaming job name to its function and source log.
_STREAMS = {
    "intake": (topics.intake, MESSAGES),
    "relay": (topics.relay, MESSAGES),
    "routing": (topics.route_tasks, MESSAGES),
    "relay-latency": (queue_watch.measure_relay_latency, MESSAGES),
    "consumer-sessions": (queue_watch.track_consumer_sessions, DELIVERIES),
    "task-status": (task_tracking.track_statuses, TASK_EVENTS),
    "history": (market_data.upsert_history, FEED_RESPONSES),
    "feed-health": (market_data.watch_feed_health, FEED_RESPONSES),
    "new-dividends": (market_data.announce_dividends, DIVIDEND_PAGES),
}


def _build_runner(run: Invocation) -> Runner:
    return Runner(run.target, run.args.every, run.args.now)


def _read_log(run: Invocation, spec: TableSpec) -> DataFrame:
    return (run.source if run.args.source else run.target).read(spec)


def _read_log_stream(run: Invocation, spec: TableSpec) -> DataFrame:
    files_per_batch = run.args.files_per_batch
    if spec == MESSAGES and not run.args.source:
        return union_by_name(
            run.target.topic(name).stream(files_per_batch)
            for name in (FRONT_TOPIC, TASKS_TOPIC)
        )
    return run.source.stream(spec, files_per_batch)


def submit(run: Invocation) -> None:
    """Validate a load request, publish it to the front topic and print its task id."""
    try:
        print(
            submit_request(
                run.args.type, dict(run.args.parameters), run.target, run.now
            )
        )
    except ValueError as error:
        raise UsageError(str(error)) from error


def work(run: Invocation) -> None:
    """Ingest submitted requests, then run the queued tasks and their subtasks."""
    worker_args = _build_runner(run), run.provider, run.endpoints, run.args.first_year
    if run.args.every:
        worker.work(*worker_args).awaitTermination()
    else:
        worker.drain(*worker_args)


def stream(run: Invocation) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    start_job, log_spec = _STREAMS[run.args.job]
    start_job(_build_runner(run), _read_log_stream(run, log_spec)).awaitTermination()


def consume(run: Invocation) -> None:
    """Decode and store the messages that a consumer group has not yet consumed."""
    topics.consume(
        _build_runner(run), _read_log_stream(run, MESSAGES), run.args.group
    ).awaitTermination()


def spawn_subtasks(run: Invocation) -> None:
    """Enqueue a subtask for each requested day, selected security and next wave of pages."""
    messages = _read_log(run, MESSAGES)
    responses = _read_log(run, FEED_RESPONSES)
    subtasks = task_tables.spawn_subtasks(
        messages, responses, run.target, run.endpoints, run.now
    )
    subtasks.groupBy("task_type").count().show(truncate=False)


def resume_backfills(run: Invocation) -> None:
    """Enqueue the requested history days that have not been loaded."""
    logs = _read_log(run, MESSAGES), _read_log(run, TASK_EVENTS)
    pending_days = task_tables.resume_backfills(
        *logs, run.target, run.endpoints, run.now, run.args.attempt
    )
    pending_days.groupBy("reason").count().show()


def append_subtasks(run: Invocation) -> None:
    """Insert subtasks from the worker topic into the task tables."""
    task_tables.append_subtasks(
        _read_log(run, MESSAGES), run.target, run.now, run.args.strict
    )


def record_message_ids(run: Invocation) -> None:
    """Update each stored task with the id of the queue message that started it."""
    task_tables.record_message_ids(
        _read_log(run, MESSAGES), _read_log(run, DELIVERIES), run.target, run.now
    )


_LOG_OPTIONS = (
    option("--source", help="data folder with the logs, if not the warehouse's"),
    *TARGET_OPTIONS,
    NOW_OPTION,
)
_INTERVAL_OPTION = option(
    "--every", help="keep polling at this interval, such as '30 seconds'"
)
_MICRO_BATCH_OPTIONS = (
    _INTERVAL_OPTION,
    option("--files-per-batch", type=int, default=FILES_PER_BATCH),
)

COMMANDS = (
    Command(
        submit,
        option("type", help="request type, such as SecuritiesHistory"),
        option("parameters", nargs="*", type=assignment, metavar="name=value"),
        *TARGET_OPTIONS,
        NOW_OPTION,
    ),
    Command(
        work,
        *RESPONSE_OPTIONS,
        *TARGET_OPTIONS,
        NOW_OPTION,
        _INTERVAL_OPTION,
        option(
            "--first-year",
            type=int,
            help="where history begins if a request names no start",
        ),
    ),
    Command(
        stream, option("job", choices=_STREAMS), *_LOG_OPTIONS, *_MICRO_BATCH_OPTIONS
    ),
    Command(consume, option("group"), *_LOG_OPTIONS, *_MICRO_BATCH_OPTIONS),
    Command(spawn_subtasks, *_LOG_OPTIONS, *URL_OPTIONS),
    Command(
        resume_backfills,
        *_LOG_OPTIONS,
        *URL_OPTIONS,
        option(
            "--attempt", default="resumed", help="each day is queued once per label"
        ),
    ),
    Command(
        append_subtasks, *_LOG_OPTIONS, flag("--strict", "fail if any id is taken")
    ),
    Command(record_message_ids, *_LOG_OPTIONS),
)
