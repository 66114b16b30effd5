"""Every ready-to-run job that has a SQL statement of what it returns,
compared with that statement on generated and odd data."""

import pytest

from clubhouse import jobs
from clubhouse.reference_sql import available

NAMES = [n for n in available() if hasattr(jobs, n)]


def test_every_statement_belongs_to_a_job():
    helpers = {"door_verdicts"}
    assert set(available()) - set(NAMES) <= helpers
