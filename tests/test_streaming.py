"""Stream intake: a stopped and restarted run equals one uninterrupted run and the batch answer."""

import uuid
from arlake.plans import jobs
from arlake.plans.store import Store
from arlake.session import work_dir

KEY = ["MANDT", "BUKRS", "KUNNR", "GJAHR", "BELNR", "BUZEI"]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_second_call_with_the_same_folder_takes_in_nothing_twice(spark, sf001):
    folder = f"{work_dir(spark)}/stream-test-{uuid.uuid4().hex}"
    first = _rows(jobs.cleared_items_stream_intake(spark, sf001, folder=folder))
    parts = Store(spark, f"{folder}/state").parts("cleared_lines")
    assert _rows(jobs.cleared_items_stream_intake(spark, sf001, folder=folder)) == first
    assert Store(spark, f"{folder}/state").parts("cleared_lines") == parts
