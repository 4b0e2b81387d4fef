"""Loading the sales warehouse, in full or batch by batch.

A ``Warehouse`` is a set of stored layers under one root folder:

* stage: ``raw`` (delivered text), ``valid`` (typed rows) and ``errors``;
* normalized: six dictionaries and ``sales``;
* star: ``calendar``, five type-2 dimensions and ``facts``, partitioned by year;
* ``mart``: the 46-column wide table, partitioned by year, sorted by date.

A valid row gets its id during validation and keeps it as normalized sale,
fact and mart row. A batch publishes only the years that it brings facts of:
their new folders replace the old ones in the commit record, so readers see
either the old or the new mart, never a part of both.

``load_batch`` runs the steps of one delivery in order. Each step reads the
stored layers before it, writes its output to fresh folders and commits
them together with its step name, so a load that stops anywhere can be run
again with the same batches and finishes as if it had never stopped: a
finished step is skipped, an unfinished one left nothing visible behind.
Replaying a delivered batch under a new batch name adds its raw rows and
errors and nothing else, because validation rejects invoice ids already
stored and every other step only adds what its target lacks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.functions.calendar import CALENDAR_END, CALENDAR_START, build_calendar
from tillstar.functions.text import fit_char
from tillstar.operators.keys import max_ids
from tillstar.operators.scd2 import empty_dimension
from tillstar.plans import star
from tillstar.plans.validation import LOGGED_COLUMNS, RAW_COLUMNS, VALID_COLUMNS, finish_numbered_sales, outcome_rows, parse_sales
from tillstar.sources.csv_stage import read_delivered
from tillstar.sources.layers import LayerStore
from tillstar.sources.mart import PARTITION, in_mart_order


def _dictionary_schema(name: str) -> T.StructType:
    fields = [T.StructField("id", T.LongType())]
    if name == "branch":
        fields += [T.StructField("branch", T.StringType()), T.StructField("city_id", T.LongType())]
    else:
        fields += [T.StructField(name, T.StringType())]
    return T.StructType(fields)


# Bytes of a row group in the raw stage.
ROW_GROUP = 4 << 20


class CalendarOrphanError(RuntimeError):
    """A valid sale is dated outside the calendar, so its fact cannot be loaded."""


class Warehouse:
    """Stored layers of the sales warehouse under ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        calendar_start: dt.date = CALENDAR_START,
        calendar_end: dt.date = CALENDAR_END,
        tax_rate: float = 5,
    ):
        self.spark = spark
        self.store = LayerStore(spark, root)
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end
        self.tax_rate = tax_rate

    # Layer access --------------------------------------------------------

    def read(self, layer: str) -> DataFrame:
        return self.store.read(layer)

    def table(self, name: str) -> DataFrame:
        """A warehouse table by name: a layer, one of the dictionaries or one of the dimensions."""
        if name in star.ALL_DICTIONARIES:
            return self.dictionaries()[name]
        if name in star.DIMENSIONS:
            return self.dimensions()[name]
        if name == "mart":
            return self.mart()
        return self.read(name)

    def dictionaries(self) -> dict[str, DataFrame]:
        """The six dictionaries, each in its own shape."""
        return star.unstack_entries(self.read("dictionaries"))

    def dimensions(self) -> dict[str, DataFrame]:
        """The five type-2 dimensions, each in its own shape."""
        return star.unstack_dimensions(self.read("dimensions"))

    def mart(self) -> DataFrame:
        """The published mart, columns in their defined order."""
        return self.read("mart").select(*star.MART_COLUMNS)

    # Set-up --------------------------------------------------------------

    def initialize(self) -> None:
        """Create empty layers, the calendar and the unknown members (once)."""
        if self.store.done("init"):
            return
        spark = self.spark
        replaces = {}
        cal = build_calendar(spark, self.calendar_start, self.calendar_end)
        replaces["calendar"] = (self.store.write("calendar", cal), cal.schema)
        dims = star.stack_dimensions(
            {name: empty_dimension(spark, key, attrs) for name, (key, attrs) in star.DIMENSIONS.items()}
        )
        replaces["dimensions"] = (self.store.write("dimensions", dims), dims.schema)
        entries = star.stack_entries(
            {name: spark.createDataFrame([], _dictionary_schema(name)) for name in star.ALL_DICTIONARIES}
        )
        empties = {"raw": _schema_of(RAW_COLUMNS, string_after=4), "dictionaries": entries.schema}
        for name, schema in empties.items():
            replaces[name] = ([], schema)
        self.store.commit(replaces=replaces, steps=["init"])

    # One batch -----------------------------------------------------------

    def load_batch(
        self, raw_batch: DataFrame, batch: str, as_of: dt.date | None = None, publish: str = "years", through: str = "mart"
    ) -> None:
        """Load one batch: raw, validation, dictionaries, sales, dimensions, facts, mart.

        New dimension versions start at ``as_of``, by default on the day that
        the row which brought them was delivered.
        ``publish`` is ``years`` to rewrite only the mart years that receive
        facts, or ``full`` to rewrite the whole mart. The load ends with the
        layer ``through``; loading the batch again later adds the rest.
        """
        steps = {
            "raw": lambda: self._stage_raw(raw_batch, batch),
            "valid": lambda: self._validate(batch),
            "dictionaries": lambda: self._extend_dictionaries(batch),
            "sales": lambda: self._normalize(batch),
            "dimensions": lambda: self._merge_dimensions(batch, as_of),
            "facts": lambda: self._load_facts(batch),
            "mart": lambda: self._publish(batch, publish),
        }
        if through not in steps:
            raise ValueError(f"no layer {through!r}; layers are {', '.join(steps)}")
        self.initialize()
        for layer, load in steps.items():
            load()
            if layer == through:
                break

    def _step(self, batch: str, name: str) -> str:
        return f"{batch}:{name}"

    def last_ids(self, table: str) -> dict[str, int]:
        """Largest id given so far per kind of row, from the commit record, so no load rescans history."""
        return dict(self.store.catalog.meta.get(f"last_ids:{table}", {}))

    def _stage_raw(self, raw_batch: DataFrame, batch: str) -> None:
        step = self._step(batch, "raw")
        if self.store.done(step):
            return
        # Rows stay where they are delivered. Small row groups let validation run
        # in parallel even if they come as a few large files.
        df = raw_batch.select(*RAW_COLUMNS)
        self.store.commit(appends={"raw": (self.store.write("raw", df, batch, row_group=ROW_GROUP), df.schema)}, steps=[step])

    def _validate(self, batch: str) -> None:
        step = self._step(batch, "validate")
        if self.store.done(step):
            return
        raw = self.store.read_tagged("raw", batch)
        stored_ids = None
        if self.store.catalog.layers.get("valid"):
            batch_ids = raw.select(fit_char(F.col("invoice_id"), 11).alias("invoice_id")).distinct()
            # Only stored ids that this batch repeats matter; the semi join
            # lets the optimizer broadcast a small batch's ids.
            stored_ids = self.read("valid").select("invoice_id").join(batch_ids, "invoice_id", "left_semi")
        numbered, last = finish_numbered_sales(parse_sales(raw), stored_ids, self.last_ids("outcomes"))
        # One write fills both tables.
        rows = outcome_rows(numbered)
        parts = self.store.write("outcomes", rows, batch, "outcome")
        self.store.commit(
            appends={name: ([p for p in parts if self.store.value(p) == outcome], rows.select(*columns).schema)
                     for name, outcome, columns in [("valid", "valid", VALID_COLUMNS), ("errors", "error", LOGGED_COLUMNS)]},
            steps=[step], meta={"last_ids:outcomes": last},
        )

    def _extend_dictionaries(self, batch: str) -> None:
        step = self._step(batch, "dictionaries")
        if self.store.done(step):
            return
        before = self.last_ids("dictionaries")
        new, last = star.new_entries(self.read("dictionaries"), star.label_firsts(self.store.read_tagged("valid", batch)), before)
        appends = {"dictionaries": (self.store.write("dictionaries", new, batch), new.schema)} if last != before else None
        self.store.commit(appends=appends, steps=[step], meta={"last_ids:dictionaries": last})

    def _normalize(self, batch: str) -> None:
        step = self._step(batch, "sales")
        if self.store.done(step):
            return
        sales = star.nds_sales(self.store.read_tagged("valid", batch), self.dictionaries())
        self.store.commit(appends={"sales": (self.store.write("sales", sales, batch), sales.schema)}, steps=[step])

    def _merge_dimensions(self, batch: str, as_of: dt.date | None) -> None:
        step = self._step(batch, "dimensions")
        if not self.store.done(step):
            self.merge_dimensions(batch, as_of, [step])

    def merge_dimensions(self, tag: str, as_of: dt.date | None, steps: list[str] | None = None) -> None:
        """Bring the dimensions up to date with all dictionary entries."""
        source, merged = self.store.catalog.layers["dictionaries"], self.store.catalog.meta.get("dimensions_merged_from", [])
        entries, versions, before = self.last_ids("dictionaries"), self.last_ids("dimensions"), self.last_ids("merged_entries")
        if source == merged and not steps:
            return
        appends = replaces = None
        if source[: len(merged)] != merged:
            all_versions = star.merge_stacked_dimensions(self.read("dimensions"), self.read("dictionaries"), as_of or F.col("since"))
            replaces = {"dimensions": (self.store.write("dimensions", all_versions, tag), all_versions.schema)}
            versions = max_ids(self.store.read_parts("dimensions", replaces["dimensions"][0]), "dimension")
        elif source != merged:
            # Entries were only added since the last merge. Each is a natural key of its own, so none closes a version.
            offsets = {name: versions.get(name, 0) - before.get(name[4:], 0) for name in star.DIMENSIONS}
            new = star.first_versions(self.store.read_parts("dictionaries", source[len(merged) :]), self.read("dictionaries"), offsets, as_of)
            appends = {"dimensions": (self.store.write("dimensions", new, tag), new.schema)}
            versions = {name: entries.get(name[4:], 0) + offset for name, offset in offsets.items()}
        self.store.commit(appends=appends, replaces=replaces, steps=steps,
                          meta={"dimensions_merged_from": source, "last_ids:dimensions": versions, "last_ids:merged_entries": entries})

    def check_dates(self, sales: DataFrame) -> None:
        """Stop if a sale has no day in the calendar."""
        day = F.to_date("datetime")
        lost = sales.filter(~day.between(F.lit(self.calendar_start), F.lit(self.calendar_end))).select("src_seq", day.alias("day")).first()
        if lost is not None:
            raise CalendarOrphanError(f"sale src_seq={lost['src_seq']} is dated {lost['day']}, outside the calendar; no facts loaded")

    def fact_rows(self, sales: DataFrame) -> DataFrame:
        """Facts for normalized sales, each pointing to the dimension versions with its entries' labels."""
        return star.stacked_fact_rows(sales, star.stacked_resolver(self.read("dimensions"), self.read("dictionaries")))

    def _load_facts(self, batch: str) -> None:
        step = self._step(batch, "facts")
        if self.store.done(step):
            return
        sales = self.store.read_tagged("sales", batch)
        self.check_dates(sales)
        facts = self.fact_rows(sales)
        self.store.commit(appends={"facts": (self.store.write("facts", facts, batch, star.YEAR), facts.schema)}, steps=[step])

    def _publish(self, batch: str, publish: str) -> None:
        step = self._step(batch, "mart")
        if self.store.done(step):
            return
        years = None
        if publish != "full" and self.store.has("mart"):
            years = sorted({self.store.value(part) for part in self.store.tagged("facts", batch)})
        self.publish_years(years, [step])

    def publish_years(self, years: list | None, steps: list[str]) -> None:
        """Write the mart of some years (None: all) anew from their facts and put it in place in one commit."""
        if years == []:
            self.store.commit(steps=steps)
            return
        self.store.commit(replaces={"mart": self.written_mart(self.store.read("facts", years))}, steps=steps,
                          values=None if years is None else {"mart": years})

    def written_mart(self, facts: DataFrame) -> tuple[list[str], T.StructType]:
        """The parts and schema of a mart written from ``facts``, to be committed in place of the same years."""
        rows = self.mart_rows(in_mart_order(facts))
        return self.store.write("mart", rows, partition_by=PARTITION), rows.schema

    def mart_rows(self, facts: DataFrame) -> DataFrame:
        """Mart rows for the given facts, through the star and wide view."""
        joined = star.star_join(facts, self.read("calendar"), self.dimensions())
        return star.mart_projection(star.wide_view(joined, self.tax_rate))


def _schema_of(columns: list[str], string_after: int) -> T.StructType:
    lineage = [
        T.StructField("src_seq", T.LongType()),
        T.StructField("src_file", T.StringType()),
        T.StructField("src_line", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
    return T.StructType(lineage + [T.StructField(c, T.StringType()) for c in columns[string_after:]])


def default_as_of(raw: DataFrame) -> dt.date:
    """The load date of a full refresh: the day the last delivered file arrived."""
    value = raw.agg(F.max("loaded_at").cast("date")).first()[0]
    return value or CALENDAR_START


def full_refresh(spark: SparkSession, raw: DataFrame, root: str, as_of: dt.date | None = None,
                 calendar_start: dt.date = CALENDAR_START, calendar_end: dt.date = CALENDAR_END) -> Warehouse:
    """Rebuild every layer under ``root`` from the raw rows and publish the mart.

    Earlier contents of all layers are discarded, in the same commit that
    publishes the new ones: a refresh that fails leaves the old mart readable.
    """
    wh = Warehouse(spark, root, calendar_start, calendar_end)
    wh.store.start_over()
    wh.load_batch(raw, "full", as_of or default_as_of(raw), publish="full")
    wh.store.publish()
    return wh


def load_raw_stage(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Load the delivered CSV files in ``folder`` into the stored raw stage under ``root`` and return it.

    A line with a wrong number of fields stops the load before anything is published.
    """
    store = LayerStore(spark, root)
    store.replace("raw", read_delivered(spark, folder))
    return store.read("raw")


def load_delivered_files(spark: SparkSession, folder: str, root: str) -> Warehouse:
    """Rebuild the warehouse under ``root`` from all CSV files in ``folder`` and publish its mart."""
    return full_refresh(spark, read_delivered(spark, folder), root)


def batches_by_arrival(raw: DataFrame) -> list[tuple[str, dt.datetime]]:
    """Batch names and arrival times: one batch per distinct ``loaded_at``, in order.

    Only the distinct arrival times reach the driver (one per delivery).
    """
    times = [r[0] for r in raw.select("loaded_at").distinct().orderBy("loaded_at").collect()]
    return [(t.strftime("%Y%m%dT%H%M%S%f"), t) for t in times]


class LoadStopped(RuntimeError):
    """A load ended early on request; running it again resumes it."""


# Waiting deliveries that the first runs load together.
CATCH_UP = 6


def incremental_load(spark: SparkSession, raw: DataFrame, root: str, stop_after_commits: int | None = None,
                     catch_up: int | None = None) -> Warehouse:
    """Load ``raw`` one delivery after the other onto the warehouse at ``root``.

    A run takes up to ``catch_up`` waiting deliveries, in the order of their
    arrival; by default six, or as many as are loaded already, if these are
    more. A run also looks through the stored ids, so that a backlog takes time
    in proportion to its size instead of to its square. All tables are the same
    as if each delivery had its own run: rows count in order of arrival
    everywhere, and a new dimension version starts on the day of the delivery
    that brought it. Deliveries already loaded into ``root`` are skipped and a half-finished run continues with its first unfinished step, so
    calling this again after a stop resumes the load. ``stop_after_commits`` ends
    it with :class:`LoadStopped` after that many commits, with the next step's
    folders already written but not published, as an operator's stop or a lost
    driver would.
    """
    wh = Warehouse(spark, root)
    if stop_after_commits is not None:
        budget = [stop_after_commits]

        def stop_when_spent(steps):
            if budget[0] <= 0:
                raise LoadStopped(f"stopped before committing {steps}")
            budget[0] -= 1

        wh.store.before_commit = stop_when_spent
    deliveries = batches_by_arrival(raw)
    waiting = [(name, time) for name, time in deliveries if not wh.store.done(f"delivery:{name}")]
    loaded = len(deliveries) - len(waiting)
    while waiting:
        # A resumed run keeps its deliveries, even if more have arrived since.
        begun = wh.store.catalog.meta.get("run", [])
        run = [d for d in waiting if d[0] in begun] or waiting[: catch_up or max(CATCH_UP, loaded)]
        names = [name for name, _ in run]
        if begun != names:
            wh.store.commit(meta={"run": names})
        stamps = [F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz") for _, time in run]
        wh.load_batch(raw.filter(F.col("loaded_at").isin(stamps)), f"from-{names[0]}")
        wh.store.commit(steps=[f"delivery:{name}" for name in names], meta={"run": []})
        waiting, loaded = waiting[len(run):], loaded + len(run)
    return wh
