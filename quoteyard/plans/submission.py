"""Validate a user's load request and publish it to the front topic."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import functions as F

from quoteyard.sources.warehouse import Warehouse
from quoteyard.tasks.messages import FRONT_TOPIC, decode, with_header
from quoteyard.tasks.requests import validate


def submit_request(
    task_type: str, parameters: Mapping[str, str], target: Warehouse, now: datetime
) -> str:
    """Publish a request and return its task ID. Raise ``ValueError`` if the request is invalid."""
    task_id = str(uuid.uuid4())
    request = with_header(
        target.spark.range(1, numPartitions=1).select(
            F.col("id").alias("seq"),
            F.lit(task_id).alias("task_id"),
            F.lit(task_type).alias("task_type"),
            F.lit(json.dumps(dict(parameters))).alias("message"),
        )
    )
    error = validate(decode(request), now.date()).first().error_message
    if error:
        raise ValueError(f"{task_type}: {error}")
    target.topic(FRONT_TOPIC).publish(request, now)
    return task_id
