import pytest

from clickpulse.plans import replay as RP
from clickpulse.plans import replay_sql as RS
from clickpulse.plans import weblog_sql as WS
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

CASES = [
    (RP.stream_batch_activity, RS.STREAM_BATCH_ACTIVITY_SQL),
    (RP.running_activity_changes, RS.RUNNING_ACTIVITY_CHANGES_SQL),
    (RP.stream_running_activity, RS.STREAM_RUNNING_ACTIVITY_SQL),
    (RP.stream_running_activity, WS.HOURLY_ACTIVITY_SQL),
    (RP.stream_state_table_upsert, RS.STATE_TABLE_UPSERT_SQL),
    (RP.stream_under_exposed_updates, RS.UNDER_EXPOSED_UPDATES_SQL),
    (RP.stream_under_exposed, RS.STREAM_UNDER_EXPOSED_SQL),
    (RP.stream_idle_expiry_activity, RS.IDLE_EXPIRY_ACTIVITY_SQL),
    (RP.idle_expiry_evictions, RS.IDLE_EXPIRY_EVICTIONS_SQL),
    (RP.idle_expiry_state_size, RS.IDLE_EXPIRY_STATE_SIZE_SQL),
    (RP.sliding_latest_changes, RS.SLIDING_LATEST_CHANGES_SQL),
    (RP.published_activity_snapshots, RS.PUBLISHED_ACTIVITY_SNAPSHOTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f"{c[0].__name__}-{i}" for i, c in enumerate(CASES)])
def test_matches_specification_sql(spark, scale, job, sql):
    tables = data_dir(scale)
    assert_same_rows(job(spark, tables), duck(tables, sql))
