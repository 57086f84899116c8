"""Draining paged marketplace sources in parallel, one partition of requests per task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


class PageError(RuntimeError):
    """A page request failed; the extract is incomplete and must not be merged."""


def fetch_pages(requests: DataFrame, fetch: Callable[[dict, object], tuple[list[dict], object]],
                schema: T.StructType, partitions: int | None = None) -> DataFrame:
    """Records of every request (for example one account and time window), page by page.

    ``fetch(request, cursor)`` returns ``(records, next_cursor)``; the first
    call gets ``cursor=None`` and paging stops when ``next_cursor`` is None.
    An exception from ``fetch`` fails the task (and the job) instead of
    leaving a partial extract. Requests are spread over ``partitions`` tasks.
    """
    names = [f.name for f in schema.fields]
    reqs = requests.repartition(partitions) if partitions else requests

    def drain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for request in batch.to_dict("records"):
                cursor = None
                while True:
                    try:
                        records, cursor = fetch(request, cursor)
                    except Exception as e:
                        raise PageError(f"page request failed for {request}: {e}") from e
                    if records:
                        yield pd.DataFrame.from_records(records, columns=names)
                    if cursor is None:
                        break

    return reqs.mapInPandas(drain, schema)
