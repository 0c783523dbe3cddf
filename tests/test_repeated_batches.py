"""A micro-batch that is repeated after a failure changes nothing, and no job replaces what it finds."""

import pytest
from tidewater.streaming import jobs, payments, sensors

LIVE_JOBS = [
    jobs.word_count_stream,
    jobs.sensor_topic_filter_copy,
    jobs.sensor_status_board,
    jobs.behavior_log_ingest,
    payments.order_receipt_reconcile,
    payments.payment_alerts,
    sensors.sensor_alarm_streaming,
    sensors.window_top_n_stream,
    sensors.resumable_count,
]


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("job", LIVE_JOBS, ids=lambda job: job.__name__)
def test_repeated_batch_changes_nothing(spark, sf001, tmp_path, job):
    before = rows(job(spark, sf001, str(tmp_path)))
    # As if the job had failed just before it noted its first batch as done.
    for noted in [*tmp_path.glob("checkpoint/commits/[0-9]*"), *tmp_path.glob("checkpoint/offsets/[0-9]*")]:
        if (noted.parent.name, noted.name) != ("offsets", "0"):
            noted.unlink()
            noted.with_name(f".{noted.name}.crc").unlink(missing_ok=True)
    assert before and rows(job(spark, sf001, str(tmp_path))) == before
