"""Each job against its reference SQL, run by DuckDB over the same raw tables.

Both the regular tables and the odd ones (NULLs, repeated rows and keys) are checked.
"""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_rows, data_dir, duck
from crimescope import jobs
from crimescope.plans import cube, quality, search

# The merge is an upsert into a table that persists between runs, so it is checked once per folder.
CASES_ONCE = {"merge_report_revisions": (jobs.merge_report_revisions, quality.MERGE_REPORT_REVISIONS_SQL)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merge_report_revisions_and_rerun(spark, folder):
    path = data_dir(folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    expected = duck(path).execute(quality.MERGE_REPORT_REVISIONS_SQL).fetchall()
    assert_same_rows(jobs.merge_report_revisions(spark, path), expected)
    # Merging the same lines again changes nothing.
    assert_same_rows(jobs.merge_report_revisions(spark, path), expected)
