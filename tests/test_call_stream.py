"""The live call feed on calls made up for the test, with files that land out of order."""

import datetime as dt

from dialtone.schemas import CALL_LOG
from dialtone.streaming.calls import current_hourly_volume, dedup_calls, distinct_calls_so_far, window_counter


def call(call_id, called, received):
    at = lambda hour: dt.datetime(2026, 1, 5, hour, tzinfo=dt.timezone.utc)
    return {"call_id": call_id, "caller_id": 1, "called_at": at(called), "received_at": at(received), "outcome": "success"}


def test_no_call_is_lost_or_counted_twice(spark, tmp_path):
    source, calls, changes, late, checkpoint = (str(tmp_path / x) for x in ("source", "calls", "changes", "late", "ck"))
    landed = [
        [call(1, 8, 8), call(1, 8, 8)],
        [call(2, 14, 14), call(1, 8, 8)],
        # Lands last, but reached the feed before the second file.
        [call(3, 11, 11), call(4, 3, 11), call(2, 14, 14)],
    ]
    for rows in landed:
        rows = [[row.get(name) for name in CALL_LOG.names] for row in rows]
        spark.createDataFrame(rows, CALL_LOG).coalesce(1).write.mode("append").parquet(source)
        count = window_counter(changes, late, window_hours=1, lateness_hours=2, per_agent=False)
        dedup_calls(spark, source, calls, checkpoint, 1, count).awaitTermination()
    assert sorted(r.call_id for r in distinct_calls_so_far(spark, calls).collect()) == [1, 2, 3, 4]
    assert sorted((r.hour_start.hour, r.calls) for r in current_hourly_volume(spark, changes).collect()) == [(8, 1), (11, 1), (14, 1)]
    assert [r.call_id for r in spark.read.parquet(late).collect()] == [4]
