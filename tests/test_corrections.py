"""Corrections of stored layers, on a small invented feed and against reference SQL."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest

from tests.helpers import assert_same_rows, duckdb_rows
from tierflow.plans import correction_jobs


BEFORE = ({"A1": "shipped", "D4": "created"}, {"2020-03-04": 3, "2020-03-05": 1}, 2, 6)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (correction_jobs.landed_file_withdrawal, correction_jobs.LANDED_FILE_WITHDRAWAL_SQL),
    (correction_jobs.quarantine_replay, correction_jobs.QUARANTINE_REPLAY_SQL),
    (correction_jobs.rule_change_rebuild, correction_jobs.RULE_CHANGE_REBUILD_SQL),
], ids=["withdrawal", "replay", "rules"])
def test_job_matches_reference_sql(spark, folder, job, sql):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(tables_dir):
        pytest.skip("no such table folder")
    assert_same_rows(job(spark, tables_dir), duckdb_rows(tables_dir, sql))
