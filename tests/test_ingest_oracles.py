"""Ingest, quarantine and overview jobs against their reference SQL."""

from __future__ import annotations

import pytest

from sparkmine.plans import ingest, listening
from tests.oracle import assert_matches

CASES = {
    "history_ingest": (ingest.history_ingest, ingest.HISTORY_INGEST_SQL),
    "catalog_ingest": (ingest.catalog_ingest, ingest.CATALOG_INGEST_SQL),
    "play_quarantine": (ingest.play_quarantine, ingest.PLAY_QUARANTINE_SQL),
    "listener_overview": (listening.listener_overview, listening.LISTENER_OVERVIEW_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, scale):
    job, sql = CASES[name]
    tables_dir = str(data_root / scale)
    assert_matches(job(spark, tables_dir), tables_dir, sql)
