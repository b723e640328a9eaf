"""The in-place profile table on small made-up rows."""

import datetime as dt
import os
import uuid
from collections import Counter

from dialtone.plans.profile_table import apply_upload, committed_version, create_table, current_table
from dialtone.plans.profiles import PROFILE_COLUMNS, profile_history, profile_upsert
from dialtone.schemas import PROFILE_UPDATES, PROFILES


def ts(day, hour=0):
    return dt.datetime(2026, 1, day, hour, tzinfo=dt.timezone.utc)


# Made-up agents and upload lines: a late line older than the applied change,
# two lines with the same changed_at, a bad id, a bad amount and a new agent.
BASE = [(1, "Ann", "1000 AA, Ede", 10.0), (1, "Ann", "1000 AA, Ede", 10.0), (2, "Bo", None, 20.0), (3, "Cy", "", None)]
UPLOAD = [
    (101, "1", "Ann B", "2000 BB, Ede", "11.50", ts(5), ts(5, 1)),
    (102, " 0001 ", "Ann C", "3000 CC, Ede", "12", ts(3), ts(9)),
    (103, "2", "Bo A", None, "", ts(4), ts(4, 2)),
    (104, "2", "Bo B", None, "21", ts(4), ts(4, 3)),
    (105, "n/a", "Nobody", None, "1", ts(6), ts(6, 1)),
    (106, "3", "Cy", None, "1,5", ts(6), ts(6, 2)),
    (107, "9", "New", "9000 ZZ, Nergens", "1.5E2", ts(7), ts(7, 1)),
]


def table_root(spark):
    return f"{spark.sparkContext.getCheckpointDir()}/profile-table-test-{uuid.uuid4().hex}"


def test_upload_in_pieces_equals_one_merge(spark):
    base = spark.createDataFrame(BASE, PROFILES)
    upload = spark.createDataFrame(UPLOAD, PROFILE_UPDATES)
    expected = Counter(profile_upsert(base, upload).collect())
    assert expected[(1, "Ann B", "2000 BB, Ede", 11.5, 101)] == 1
    assert expected[(2, "Bo B", None, 21.0, 104)] == 1
    assert expected[(3, "Cy", "", None, None)] == 1
    assert expected[(9, "New", "9000 ZZ, Nergens", 150.0, 107)] == 1

    root = table_root(spark)
    create_table(spark, root, base)
    quarantine = os.path.join(root, "quarantine")
    # The newest line first, the late older line afterwards, then everything again.
    apply_upload(spark, root, upload.where("change_id = 101"), quarantine)
    apply_upload(spark, root, upload.where("change_id <> 101"), quarantine)
    apply_upload(spark, root, upload, quarantine)
    assert committed_version(spark, root) == 3
    got = Counter(current_table(spark, root).select(*PROFILE_COLUMNS, "last_change_id").collect())
    assert got == expected
    reasons = Counter(r.reason for r in spark.read.parquet(quarantine).collect())
    assert reasons == {"bad_id": 1, "bad_amount": 1}


def test_history_versions(spark):
    upload = spark.createDataFrame(UPLOAD, PROFILE_UPDATES)
    got = {r.change_id: (r.valid_from, r.valid_to, r.is_current) for r in profile_history(upload).collect()}

    def utc(day):
        # Collected timestamps are naive, in the session's UTC time zone.
        return ts(day).replace(tzinfo=None)

    assert got[102] == (utc(3), utc(5), False)
    assert got[101] == (utc(5), None, True)
    assert got[103] == (utc(4), utc(4), False)
    assert got[104] == (utc(4), None, True)
    assert 105 not in got and 106 not in got
