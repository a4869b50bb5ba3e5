"""Check that the state read per micro-batch does not grow with the stream's history."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.support import parse_ts, make_df, make_reading, make_receipt
from tillcast.functions.dates import to_date_key
from tillcast.schemas import RECEIPTS, TEXT_LINES, WEATHER
from tillcast.sources.partitioned_tables import PartitionedTable
from tillcast.streaming.receipts import PromotionMatches
from tillcast.streaming.service_periods import ServicePeriods
from tillcast.streaming.weather import PromotionSwitches
from tillcast.streaming.words import SlidingTopWords

NUM_BATCHES = 30
INPUTS = {
    PromotionMatches: [RECEIPTS, WEATHER],
    PromotionSwitches: [WEATHER],
    ServicePeriods: [RECEIPTS],
    SlidingTopWords: [TEXT_LINES],
}


def make_batch_rows(batch_id: int) -> list[dict]:
    """Return one row for the batch's week and one late row for the previous week, with the columns of every input."""
    timestamps = [
        parse_ts("2022-01-10 12:00") + timedelta(weeks=week)
        for week in (batch_id - 1, batch_id)
    ]
    return [
        make_receipt(date_time=ts, received_at=ts, line="hot tea")
        | make_reading(wthr_date=to_date_key(ts), avg_tmpr_c=temperature)
        for ts, temperature in zip(timestamps, (20.0 + 10 * (batch_id % 2), 20.0))
    ]


def read_back(spark, job_type, folder: str) -> list[tuple[int, int]]:
    """Return, for each micro-batch, the number of files the job read from its own tables and their total row count."""
    job = job_type(spark, folder)
    input_files = []
    read_counts = []

    def track_input_files(read_fn):
        def read_and_record(*args, **kwargs):
            df = read_fn(*args, **kwargs)
            input_files.extend(df.inputFiles())
            return df

        return read_and_record

    for table in vars(job).values():
        if isinstance(table, PartitionedTable):
            table.read = track_input_files(table.read)
    for batch_id in range(NUM_BATCHES):
        input_files.clear()
        job.apply_batch(
            job.prepare(
                *(
                    make_df(spark, schema, make_batch_rows(batch_id))
                    for schema in INPUTS[job_type]
                )
            ),
            batch_id,
        )
        read_counts.append(
            (
                len(input_files),
                sum(
                    pq.read_metadata(urlparse(uri).path).num_rows for uri in input_files
                ),
            )
        )
    return read_counts


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    with ThreadPoolExecutor() as pool:
        return {
            job_type: pool.submit(
                read_back, spark, job_type, str(tmp_path_factory.mktemp("job"))
            )
            for job_type in INPUTS
        }


@pytest.mark.parametrize("job_type", INPUTS)
def test_files_and_rows_read_per_batch_stay_bounded(runs, job_type):
    read_counts = runs[job_type].result()
    assert max(read_counts) > (0, 0)
    assert read_counts[-2:] == read_counts[4:6]
