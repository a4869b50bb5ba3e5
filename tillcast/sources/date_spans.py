"""Date range filters for pruning a scan to the dates present in another DataFrame."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, lit, unix_date

from tillcast.functions.dates import month_start

# A larger predicate would cost more to plan and evaluate than it saves.
_MAX_SPANS = 16


@dataclass(frozen=True)
class DateSpans:
    """A bounded set of inclusive date ranges covering all dates in a DataFrame.

    A micro-batch has mostly recent dates, but one till with a reset clock would widen a single range to
    the entire history. Each recent month therefore gets its own range, and older months are merged into one.
    """

    # Stored as epoch days, because a faulty clock can produce years outside Python's date range.
    spans: tuple[tuple[int, int], ...]

    @classmethod
    def of(cls, df: DataFrame, time_col: Column) -> "DateSpans":
        """Build ranges from the monthly min and max of a date or timestamp column. Nulls are ignored."""
        epoch_day = unix_date(time_col.cast("date"))
        bounds_df = (
            df.filter(time_col.isNotNull())
            .groupBy(month_start(time_col))
            .agg(F.min(epoch_day), F.max(epoch_day))
        )
        monthly_spans = sorted((start, end) for _, start, end in bounds_df.collect())
        spans = monthly_spans[-_MAX_SPANS:]
        if spans:
            spans[0] = (monthly_spans[0][0], spans[0][1])
        return cls(tuple(spans))

    def any(self, predicate: Callable[[Column, Column], Column]) -> Column:
        """Combine ``predicate(start, end)`` for all ranges with OR. Simple comparisons allow predicate pushdown."""
        date_ranges = (
            [date_from_unix_date(lit(epoch_day)) for epoch_day in span]
            for span in self.spans
        )
        return reduce(
            or_, (predicate(start, end) for start, end in date_ranges), lit(False)
        )
