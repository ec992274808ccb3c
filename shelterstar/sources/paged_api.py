"""A Spark data source that reads a paged JSON API, one page per task.

The outcomes API serves records ordered by a column, ``limit`` at a time,
starting at ``offset``. Pages are planned up front — offsets 0, limit,
2 * limit, ... below ``offset_bound`` — and each becomes one input partition,
fetched and parsed on an executor, so pages are read in parallel and never
pass through the driver. An empty page yields no rows; a failed request
fails its task (Spark retries it); only the eleven kept record fields are
returned, an absent key giving null.

The page address is a template with ``{offset}``, ``{limit}`` and ``{order}``
placeholders: an ``http(s)://`` URL, or a file path (useful for landed pages
and tests).

Register once per session and read::

    register(spark)
    spark.read.format("paged_json").option("url", "https://host/resource.json?$limit={limit}"
        "&$offset={offset}&$order={order}").option("limit", 50000).option("offset_bound", 1000000).load()

``offset_bound`` is required. A full last page means that records lie beyond the bound, and fails
the read, unless ``open_end`` is set because the caller goes on reading from there with
``offset_start``. ``headers`` takes request headers as a JSON object. With ``with_offset`` each record
carries the offset of its page in ``page_offset``, which shows the pages that were empty.
"""

from __future__ import annotations

import json
import urllib.request

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# The eleven fields kept from a record, in record order.
FIELDS: tuple[str, ...] = (
    "animal_id",
    "name",
    "datetime",
    "monthyear",
    "date_of_birth",
    "outcome_type",
    "animal_type",
    "sex_upon_outcome",
    "age_upon_outcome",
    "breed",
    "color",
)

DEFAULT_LIMIT = 50_000
DEFAULT_ORDER = "animal_id"


class PageOffset(InputPartition):
    def __init__(self, offset: int):
        self.offset = offset


class PagedJsonReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.url = options["url"]
        self.limit = int(options.get("limit", DEFAULT_LIMIT))
        self.order = options.get("order", DEFAULT_ORDER)
        if "offset_bound" not in options:
            raise ValueError("the option offset_bound is required: offsets at or beyond it are not read")
        self.start = int(options.get("offset_start", 0))
        self.bound = int(options["offset_bound"])
        self.open_end = options.get("open_end", "false").lower() == "true"
        self.with_offset = options.get("with_offset", "false").lower() == "true"
        self.headers = {"accept": "application/json"} | json.loads(options.get("headers", "{}"))
        self.timeout = float(options.get("timeout_seconds", 60))

    def partitions(self):
        return [PageOffset(o) for o in range(self.start, self.bound, self.limit)]

    def _fetch(self, offset: int) -> str:
        address = self.url.format(offset=offset, limit=self.limit, order=self.order)
        if address.startswith(("http://", "https://")):
            request = urllib.request.Request(address, headers=self.headers)
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                if response.status != 200:
                    raise OSError(f"{address}: HTTP {response.status}")
                return response.read().decode("utf-8")
        path = address[len("file://"):] if address.startswith("file://") else address
        with open(path, encoding="utf-8") as handle:
            return handle.read()

    def read(self, partition: PageOffset):
        records = json.loads(self._fetch(partition.offset))
        if not isinstance(records, list):
            raise ValueError(f"page at offset {partition.offset} is not a JSON array")
        if not self.open_end and partition.offset + self.limit >= self.bound and len(records) >= self.limit:
            raise ValueError(f"the last planned page (offset {partition.offset}) is full: raise offset_bound ({self.bound})")
        place = (partition.offset,) if self.with_offset else ()
        for record in records:
            yield tuple(None if record.get(k) is None else str(record.get(k)) for k in FIELDS) + place


class PagedJsonDataSource(DataSource):
    """``spark.read.format("paged_json")``: records of a paged JSON API."""

    @classmethod
    def name(cls) -> str:
        return "paged_json"

    def schema(self) -> str:
        with_offset = self.options.get("with_offset", "false").lower() == "true"
        return ", ".join(f"{f} string" for f in FIELDS) + (", page_offset long" if with_offset else "")

    def reader(self, schema) -> DataSourceReader:
        return PagedJsonReader(self.options)


def register(spark: SparkSession) -> None:
    """Make ``format("paged_json")`` available in this session."""
    spark.dataSource.register(PagedJsonDataSource)
