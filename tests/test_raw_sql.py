"""Jobs over the raw tables against their reference SQL, run by DuckDB over the same Parquet files."""

import os

import duckdb
import pytest

from legislake.operators import changes as C
from legislake.operators import content as T
from legislake.plans import jobs
from legislake.sources import docs as D

RAW_TABLES = ["bill_docs", "vote_docs", "file_manifest", "image_catalog"]

CASES = {
    "scan_bill_files": (jobs.scan_bill_files, D.SCAN_BILL_FILES_SQL),
    "scan_vote_files": (jobs.scan_vote_files, D.SCAN_VOTE_FILES_SQL),
    "manifest_store": (jobs.manifest_store, C.MANIFEST_STORE_SQL),
    "manifest_rejects": (jobs.manifest_rejects, C.MANIFEST_REJECTS_SQL),
    "corpus_manifest": (jobs.corpus_manifest, C.CORPUS_MANIFEST_SQL),
    "snapshot_diff": (jobs.snapshot_diff, C.SNAPSHOT_DIFF_SQL),
    "diff_summary": (jobs.diff_summary, C.DIFF_SUMMARY_SQL),
    "thumbnail_sizes": (jobs.thumbnail_sizes, T.THUMBNAIL_SIZES_SQL),
    "thumbnail_worklist": (jobs.thumbnail_worklist, T.THUMBNAIL_WORKLIST_SQL),
    "thumbnail_plan": (jobs.thumbnail_plan, T.THUMBNAIL_PLAN_SQL),
}


def _key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", list(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    source = os.path.join(data_root, folder)
    got = sorted((tuple(r) for r in job(spark, source).collect()), key=_key)
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(source, t + '.parquet')}')")
    want = sorted((tuple(r) for r in con.execute(sql).fetchall()), key=_key)
    assert got == want
