"""Jobs that write and read back (validation, upserts, streams) and the model
frame agree with DuckDB statements of their final result on two copies of the feeds."""

import pytest

from foodlens.operators import quality as qa
from foodlens.plans import merges as me
from foodlens.plans import model as mo
from foodlens.plans import queries as q
from foodlens.streaming import jobs as st
from tests.conftest import data_root
from tests.oracle import assert_same_rows

CASES = [
    ("input_profile", q.input_profile, qa.INPUT_PROFILE_SQL),
    ("quarantine_invalid_rows", q.quarantine_invalid_rows, qa.QUARANTINE_INVALID_ROWS_SQL),
    ("training_frame", q.training_frame, mo.TRAINING_FRAME_SQL),
    ("unemployment_release_merge", q.unemployment_release_merge, me.UNEMPLOYMENT_RELEASE_MERGE_SQL),
    ("partner_current", q.partner_current, me.PARTNER_CURRENT_SQL),
    ("unemployment_stream_current", q.unemployment_stream_current, st.UNEMPLOYMENT_STREAM_CURRENT_SQL),
    ("release_volume_stream", q.release_volume_stream, st.RELEASE_VOLUME_STREAM_SQL),
    ("partner_submission_stream", q.partner_submission_stream, st.PARTNER_SUBMISSION_STREAM_SQL),
]


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, copy, name, job, sql):
    root = f"{data_root()}/{copy}"
    assert_same_rows(job(spark, root), sql, root)
