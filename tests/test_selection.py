"""Tests for the selections that a batch's refreshes make between loads, and their storage usage."""

from contextlib import ExitStack

from quoteyard.operators.reuse import shuffles_freed_early
from tests.support import values

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_overlapping_shuffle_cleanup_contexts_restore_session_config(spark):
    with ExitStack() as outer_stack, shuffles_freed_early(spark):
        outer_stack.enter_context(shuffles_freed_early(spark))
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == "false"
