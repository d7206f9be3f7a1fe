import pytest

from clickpulse.plans import events_reports as E
from clickpulse.plans import events_sql as ES
from clickpulse.plans import kafka_jobs as KJ
from clickpulse.plans import kafka_sql as KS
from clickpulse.plans import publish as PB
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

CASES = [
    (E.events_hourly_activity, ES.EVENTS_HOURLY_ACTIVITY_SQL),
    (E.events_hourly_visitors, ES.EVENTS_HOURLY_VISITORS_SQL),
    (E.events_shifted_activity, ES.EVENTS_SHIFTED_ACTIVITY_SQL),
    (E.events_hourly_under_exposed, ES.EVENTS_HOURLY_UNDER_EXPOSED_SQL),
    (KJ.kafka_hourly_under_exposed, KS.KAFKA_HOURLY_UNDER_EXPOSED_SQL),
    (E.events_idle_expiry_activity, ES.EVENTS_IDLE_EXPIRY_SQL),
    (KJ.kafka_decoded_values, KS.KAFKA_DECODED_VALUES_SQL),
    (KJ.kafka_hourly_activity, KS.KAFKA_HOURLY_ACTIVITY_SQL),
    (KJ.kafka_hourly_visitors, KS.KAFKA_HOURLY_VISITORS_SQL),
    (KJ.kafka_rejected_messages, KS.KAFKA_REJECTED_SQL),
    (KJ.kafka_event_delay, KS.KAFKA_EVENT_DELAY_SQL),
    (KJ.kafka_word_count, KS.KAFKA_WORD_COUNT_SQL),
    (KJ.word_tokens, KS.WORD_TOKENS_SQL),
    (KJ.stream_word_count_batches, KS.STREAM_WORD_COUNT_BATCHES_SQL),
    (KJ.documents_word_count, KS.DOCUMENTS_WORD_COUNT_SQL),
    (PB.encode_log_lines, KS.ENCODED_LINES_SQL),
    (PB.landing_file_publish, KS.LANDING_PUBLISH_SQL),
    (PB.kafka_click_publish, KS.CLICK_MESSAGES_SQL),
    (PB.landing_to_kafka_forward, KS.FORWARDED_LINES_SQL),
    (PB.kafka_archive_to_landing, KS.KAFKA_ARCHIVE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_specification_sql(spark, scale, job, sql):
    tables = data_dir(scale)
    assert_same_rows(job(spark, tables), duck(tables, sql))
