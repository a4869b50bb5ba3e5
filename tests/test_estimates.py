"""Check that estimates stay within their error bounds on inputs large enough to force sketch approximation."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import pytest

from tests.support import parse_ts, make_receipt, run_reference_sql, write_tables
from tillcast.plans import reports, words


@pytest.fixture(scope="module")
def varied_tables(tmp_path_factory) -> str:
    """Write receipts and words whose cardinality far exceeds sketch capacity. Frequent words appear only at the end."""
    rng = Random(3)
    receipts = [
        make_receipt(
            receipt_id=f"T{rng.randrange(50_000)}",
            date_time=parse_ts(rng.choice(["2022-06-30", "2022-07-01"])),
            total_cost=rng.lognormvariate(3, 1),
        )
        for _ in range(80_000)
    ]
    rare_words = [f"rare{i}" for i in range(200_000)]
    tokens = rare_words + [
        f"common{count}" for count in range(80, 300, 10) for _ in range(count)
    ]
    lines = [
        (
            start,
            parse_ts("2022-07-01 23:55") + timedelta(seconds=start / 400),
            None,
            " ".join(tokens[start : start + 100]),
        )
        for start in range(0, len(tokens), 100)
    ]
    return write_tables(
        tmp_path_factory.mktemp("varied"), receipts=receipts, text_lines=lines
    )


@pytest.fixture(params=["awkward_tables", "varied_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def approx_count(exact_count: int):
    return pytest.approx(exact_count, rel=0.05, abs=2 if exact_count else 0)


def test_distinct_receipts(spark, tables):
    estimates = {
        row[:3]: row.distinct_receipts
        for row in reports.approx_distinct_receipts(spark, tables).collect()
    }
    assert estimates == {
        row[:3]: approx_count(row[3])
        for row in run_reference_sql("exact_distinct_receipts", tables).fetchall()
    }


def test_vocabulary(spark, tables):
    estimates = {
        row[:2]: row[2:]
        for row in words.approx_vocabulary_stream(spark, tables).collect()
    }
    assert estimates == {
        row[:2]: (approx_count(row[2]), approx_count(row[3]))
        for row in run_reference_sql("exact_vocabulary", tables).fetchall()
    }


def test_net_cost_quantiles(spark, tables):
    priced_receipts = (
        run_reference_sql("placed_receipts", tables)
        .filter("year(date) = 2022 AND net_cost IS NOT NULL")
        .order("net_cost")
    )
    costs_by_group = defaultdict(list)
    for franchise_id, size, cost in priced_receipts.select(
        "franchise_id, order_size, net_cost"
    ).fetchall():
        costs_by_group[franchise_id, size].append(cost)

    rows = reports.approx_net_cost_quantiles(spark, tables).collect()

    assert {row[:2]: row.receipt_rows for row in rows} == {
        group: len(costs) for group, costs in costs_by_group.items()
    }
    for row in rows:
        costs, count = costs_by_group[row[:2]], row.receipt_rows
        for quantile, estimate in zip((0.5, 0.9, 0.99), (row.p50, row.p90, row.p99)):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert (
                costs[max(min_rank, 1) - 1]
                <= estimate
                <= costs[min(max_rank, count) - 1]
            )


def test_frequent_words(spark, tables):
    exact_counts = Counter(
        word
        for (word,) in run_reference_sql("feed_words", tables).select("word").fetchall()
    )
    total = exact_counts.total()

    rows = words.approx_frequent_words(spark, tables).collect()

    assert (
        {row.word for row in rows}
        >= {word for word, count in exact_counts.items() if count >= total / 1000}
        != set()
    )
    for row in rows:
        assert row.total_words == total
        assert exact_counts[row.word] >= total / 2000
        assert abs(row.occurrences - exact_counts[row.word]) <= total / 2000
