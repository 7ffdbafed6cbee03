"""The mart load: raw, staging and core tables, first or repeat.

``refresh`` runs every step in dependency order.  All tables of a load are
written as one release: readers see the mart as before the load until its last
step has finished, then all of it as after.  Rerunning a load that stopped
part-way (same delivery, same load time) goes on where it stopped.

Deliveries are told apart by their content and load time.  The last one given
again changes nothing; a different one under its load time, or one with an
older load time, is refused before anything is written.

Sales are staged incrementally: only raw rows stamped after the newest stored
stamp are conformed and upserted (direct sales on ``transaction_id``, each
reseller feed on ``(reseller_id, transaction_id)`` so one reseller's batch
never removes another's rows).  Staged sales and the fact are filed by sale
month, and the fact is computed anew only for months whose staged files
changed.  Dimensions are rebuilt from each delivery alone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starmart.functions.dates import parse_date
from starmart.operators.contracts import enforce_contract, require_primary_key
from starmart.operators.dedup import collapse_by_min
from starmart.operators.incremental import guard_schema, high_watermark, newer_than, upsert_by_key
from starmart.operators.relational import union_all
from starmart.plans import core, staging
from starmart.plans.calendar import DEFAULT_END, DEFAULT_START, dim_date
from starmart.plans.quarantine import DELIVERED, QUARANTINE, as_delivered, faults, faulty_sales
from starmart.plans.raw import RAW_NAMES, land
from starmart.plans.schemas import CORE_TABLES, CUSTOMER_ATTRIBUTES, STAGING_DIRECT_SALES
from starmart.plans.suppression import erased_people, listed_customers, without_erased
from starmart.sources.files import SALES_SOURCES, SOURCE_SCHEMAS, Sources
from starmart.sources.store import TableStore, gathered_by

# Load time used when a caller does not give one, so that repeated runs of the
# same delivery are recognised as the same load.
DEFAULT_LOAD_TIME = "2024-01-01 00:00:00"

# Sales from which a task files its own by month, without shuffling them first.
ROWS_TO_FILE_ALONE = 400_000

# Staged table of each sales source.
STAGED_SALES = {
    "direct_sales": "staging_direct_sales",
    "reseller_flat_sales": "staging_flat_reseller_sales",
    "reseller_nested_sales": "staging_nested_reseller_sales",
}

STAGED_SALES_KEYS = {
    "staging_direct_sales": ["transaction_id"],
    "staging_flat_reseller_sales": ["reseller_id", "transaction_id"],
    "staging_nested_reseller_sales": ["reseller_id", "transaction_id"],
}

LAYER_OF = {
    **{raw: "raw" for raw in RAW_NAMES.values()},
    **{
        name: "staging"
        for name in (
            "staging_channels",
            "staging_resellers",
            "staging_products",
            "staging_customers",
            "staging_direct_sales",
            "staging_flat_reseller_sales",
            "staging_nested_reseller_sales",
            "staging_transactions",
        )
    },
    **{name: "core" for name in CORE_TABLES},
}


# The load's steps in dependency order: every step of a wave reads only
# tables of earlier waves (or sources).  Sales staging does not wait for the
# customer dimension, since sales are keyed by hashing, not by lookup.
LOAD_WAVES = [
    [*RAW_NAMES.values(), "dim_date"],
    ["staging_channels", "staging_resellers", "dim_geography"],
    ["staging_products", "dim_channel", "dim_sales_agent"],
    ["dim_product", "staging_customers"],
    ["dim_customer", "staging_direct_sales", "staging_flat_reseller_sales", "staging_nested_reseller_sales"],
    ["staging_transactions"],
    ["fact_sales"],
]


def sale_month(df: DataFrame):
    """Sales are filed by sale month (yyyyMM), so an upsert rewrites only the
    months it touches."""
    return F.floor(df["bought_date_key"] / 100).cast("int")


def landed_rows(store: TableStore, source: str, versions: list[int]) -> int:
    """How many rows of ``source`` these versions of its raw table brought."""
    return sum(store.commit_record("raw", RAW_NAMES[source], v)["meta"]["content"]["rows"] for v in versions)


def by_month(source: str, raw: DataFrame, rows: int) -> DataFrame:
    """Raw sales of ``source``, about ``rows`` of them, ready to be filed by month.

    Those of a month are brought together in few tasks, unless there are so
    many that each task fills a file of its own for every month anyway.
    """
    if rows >= ROWS_TO_FILE_ALONE * raw.sparkSession.sparkContext.defaultParallelism:
        return raw
    return gathered_by(raw, F.trunc(parse_date("bought_date" if source == "direct_sales" else "created_date"), "month"))


def stored_watermark(store: TableStore, layer: str, name: str):
    """The newest load time of a stored table: from its commit record when
    the writer recorded it, else by scanning the table's stamps."""
    if not store.exists(layer, name):
        return None
    recorded = store.commit_record(layer, name).get("meta", {}).get("high_watermark")
    return recorded if recorded is not None else high_watermark(store.read(layer, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a table that arrives in fewer splits than the cluster has
    cores, so that landing and every later step use all cores.  Inputs of
    many files are left as they are."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


@dataclass
class Mart:
    """Read access to the stored tables of one warehouse.

    ``outcome`` tells what the load that returned it did: ``loaded`` or
    ``unchanged``.
    """

    store: TableStore
    outcome: str = "loaded"

    def table(self, name: str) -> DataFrame:
        stored = self.store.read(LAYER_OF[name], name)
        return stored.select(*STAGING_DIRECT_SALES.fieldNames()) if name == "staging_direct_sales" else stored

    def fact(self) -> DataFrame:
        return self.table("fact_sales")

    def exists(self, name: str) -> bool:
        return self.store.exists(LAYER_OF[name], name)


def _load_id(loaded_at) -> str:
    """A load time (datetime or text) as text that sorts by time."""
    return (dt.datetime.fromisoformat(loaded_at) if isinstance(loaded_at, str) else loaded_at).isoformat(sep=" ")


class DeliveryError(ValueError):
    """A delivery that may not be loaded after those already loaded."""


def _content_columns(df: DataFrame) -> list:
    digest = F.sum(F.xxhash64(*df.columns).cast("decimal(28,0)")).cast("string")
    return [F.count(F.lit(1)).alias("rows"), digest.alias("digest")]


def content(df: DataFrame) -> dict:
    """Row count and the sum of all rows' hashes: repeats count, order does not."""
    return df.agg(*_content_columns(df)).first().asDict()


def last_load(store: TableStore) -> dict | None:
    """Load time and content of the last delivery that was loaded."""
    loads = store.releases("load-")
    return store.release_details(loads[-1]) if loads else None


def stored_sales(store: TableStore, source: str) -> DataFrame:
    """Every sale of ``source`` that was ever landed, as last delivered.

    A delivery replaces the raw table, but earlier versions stay; of a sale's
    rows those of its newest delivery count, repeats included.
    """
    name = RAW_NAMES[source]
    versions = store.versions("raw", name)
    whole = [v for v in versions if store.commit_record("raw", name, v)["meta"].get("holds_all_sales")]
    versions = [v for v in versions if v >= max(whole, default=0)]
    if len(versions) == 1:
        return store.read("raw", name)
    keys = STAGED_SALES_KEYS[STAGED_SALES[source]]
    rows = union_all(*[store.read("raw", name, v) for v in versions])
    newest = rows.groupBy(*keys).agg(F.max("loaded_timestamp").alias("__newest")).dropna()
    return rows.join(newest, keys, "left").where("coalesce(loaded_timestamp = __newest, true)").select(*rows.columns)


def rewritten_months(store: TableStore, layer: str, name: str, since: int) -> set[int | None]:
    """Months whose files differ between version ``since`` and the current one."""
    before, after = (store.commit_record(layer, name, v)["parts"] for v in (since, None))
    return {None if m == "null" else int(m) for m in after if after[m] != before.get(m)}


def stack_sales(store: TableStore) -> None:
    """Bring the stack of all staged sales up to date with the three feeds.

    Direct sales are staged in the stack's own shape, so it shares their files.
    """
    direct, *resold = [("staging", name) for name in STAGED_SALES.values()]
    store.derive_by_value("staging", "staging_transactions", resold, staging.staging_transactions, sale_month, as_is=direct)


def build_fact(store: TableStore) -> None:
    """Bring the fact up to date with the staged sales and the sales agents.

    Direct sales are staged with all columns of the fact, so it shares their
    files.  In a mart with a quarantine, faulty sales stay out of it, so there
    it has files of its own.
    """
    agents = store.read("core", "dim_sales_agent")
    basis = str(content(agents.select("original_reseller_id", "sales_agent_key")))
    if store.exists(*QUARANTINE):
        build = lambda staged: core.fact_sales(staged, agents).where(F.size(faults()) == 0)
        store.derive_by_value("core", "fact_sales", [("staging", "staging_transactions")], build, sale_month, f"{basis} without faults")
        return
    direct, *resold = [("staging", name) for name in STAGED_SALES.values()]
    build = lambda *feeds: core.fact_sales(staging.staging_transactions(*feeds), agents)
    store.derive_by_value("core", "fact_sales", resold, build, sale_month, basis, as_is=direct)


def publish_customers(store: TableStore) -> None:
    """Publish the customer dimension, which shares the files of the staged
    customers: it has the same rows and all but one of their columns."""
    staged, (_, keys) = ("staging", "staging_customers"), CORE_TABLES["dim_customer"]
    check = lambda written: require_primary_key(written, keys, "dim_customer")
    store.share("core", "dim_customer", core.dim_customer(store.read(*staged)), staged, check)


class Load:
    """The steps that bring all tables up to date, as one release.

    ``sources`` are the delivered tables.  Without sales among them, stored
    sales are conformed again to the delivered master data.
    """

    def __init__(
        self,
        store: TableStore,
        kind: str,
        sources: dict[str, DataFrame],
        loaded_at,
        calendar=None,
        only_changes: bool = False,
        hold_back_faulty: bool = False,
    ):
        self.sources = sources
        self.loaded_at = _load_id(loaded_at)
        self.calendar = calendar
        self.only_changes = only_changes
        self.hold_back_faulty = hold_back_faulty or store.exists(*QUARANTINE)
        self.brings_sales = SALES_SOURCES[0] in sources
        self.name = self._attempt(store, f"{kind}-{dt.datetime.fromisoformat(self.loaded_at):%Y%m%dT%H%M%S%f}")
        self.store = store.within(self.name)
        self.erased = erased_people(store)
        if self.erased is not None and "customers" in sources:
            self.erased = self.erased.unionByName(listed_customers(sources["customers"], self.erased))

    def _attempt(self, store: TableStore, kind: str) -> str:
        """The release to go on with, or a new one.

        A stopped attempt goes on only if it landed the same content and no
        other writer has changed a table that it had already written.
        """
        landed = {source: RAW_NAMES[source] for source in self.sources}
        begun = sorted({r for raw in landed.values() for r in store.unfinished("raw", raw) if r.startswith(kind)}, key=lambda r: int(r.rsplit("-", 1)[1]))
        if not begun:
            return f"{kind}-1"
        last = store.within(begun[-1])
        same = all(last.written_in(begun[-1], layer, name) for name, layer in LAYER_OF.items() if begun[-1] in store.unfinished(layer, name))
        for source, raw in landed.items():
            if same and last.written_in(begun[-1], "raw", raw):
                same = last.commit_record("raw", raw)["meta"]["content"] == content(self.sources[source])
        return begun[-1] if same else f"{kind}-{int(begun[-1].rsplit('-', 1)[1]) + 1}"

    def table(self, name: str) -> DataFrame:
        return self.store.read(LAYER_OF[name], name)

    def publish_core(self, name: str, df: DataFrame) -> DataFrame:
        """Publish a core table; one that breaks its contract or, for a
        dimension, has a null or repeated key is refused."""
        contract, keys = CORE_TABLES[name]
        df = enforce_contract(df, contract, name)
        check = (lambda written: require_primary_key(written, keys, name)) if keys else None
        return self.store.publish("core", name, df, validate=check)

    def land(self, source: str) -> None:
        """Land a source; its content is summed up while it is written."""
        seen = Observation()
        delivered = spread(self.sources[source])
        delivered = delivered.observe(seen, *_content_columns(delivered))
        raw = without_erased(source, land(source, delivered, self.loaded_at), self.erased)
        self.store.publish("raw", RAW_NAMES[source], raw, meta=lambda: {"content": seen.get})

    def stage_customers(self) -> None:
        feeds = [self.table(RAW_NAMES[s]) if self.brings_sales else stored_sales(self.store, s) for s in SALES_SOURCES[1:]]
        customers = staging.staging_customers(self.table("raw_customers"), *feeds, self.table("dim_sales_agent"))
        stored = self.store.read_or_none("staging", "staging_customers")
        if self.only_changes and stored is not None:
            # Resellers' customers are known from their sales alone, so those
            # of earlier deliveries stay and their attributes are merged.
            resold = union_all(*[c.where("original_customer_id is null and reseller_id <> 0") for c in (stored, customers)])
            rest = [c for c in CUSTOMER_ATTRIBUTES if c != "customer_email"] + ["original_customer_id", "sales_agent_key"]
            resold = collapse_by_min(resold, ["customer_key", "customer_email", "reseller_id"], rest)
            direct = customers.where("original_customer_id is not null or reseller_id = 0")
            customers = direct.unionByName(resold.select(*direct.columns))
        self.store.publish("staging", "staging_customers", customers)

    def conform(self, source: str, raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """Raw sales of ``source`` in the staged shape, with this load's master data."""
        products, channels = self.table("dim_product"), self.table("dim_channel")
        if source == "direct_sales":
            return staging.staging_direct_sales(raw, products, channels, keep)
        nested = source == "reseller_nested_sales"
        quantity = "qty" if nested else "quantity"
        return staging.staging_reseller_sales(raw, products, channels, self.table("dim_sales_agent"), quantity, nested, keep)

    def to_stage(self, source: str, raw: DataFrame) -> DataFrame:
        """Conformed sales of ``source`` as they are stored: direct ones with
        the fact's keys too, which depend on nothing but the sale."""
        staged = self.conform(source, raw)
        return core.with_direct_sales_keys(staged) if source == "direct_sales" else staged

    def stage_sales(self, source: str) -> None:
        name = STAGED_SALES[source]
        watermark = stored_watermark(self.store, "staging", name)
        if not self.brings_sales:
            rows = landed_rows(self.store, source, self.store.versions("raw", RAW_NAMES[source]))
            batch = self.to_stage(source, by_month(source, stored_sales(self.store, source), rows))
            self.store.publish_by_value("staging", name, batch, sale_month(batch), meta={"high_watermark": str(watermark)}, gathered=True)
            return
        fresh = newer_than(self.table(RAW_NAMES[source]), watermark)
        target = self.store.read_or_none("staging", name)
        rows = landed_rows(self.store, source, self.store.versions("raw", RAW_NAMES[source])[-1:])
        batch = self.to_stage(source, by_month(source, fresh, rows))
        guard_schema(name, target, batch)
        if target is not None and fresh.isEmpty():
            return
        # Every staged row of this load carries its load time, so that time is
        # the table's new high-water mark; keeping it in the commit record
        # spares the next load a scan of the whole table.
        self.store.upsert_by_value("staging", name, batch, STAGED_SALES_KEYS[name], sale_month, meta={"high_watermark": self.loaded_at}, gathered=True)

    def publish_fact(self) -> None:
        """The fact and, where faulty sales are held back, their quarantine.

        All stored sales are checked, so those that new master data mend
        leave the quarantine and enter the fact.
        """
        if self.hold_back_faulty:
            agents = self.table("dim_sales_agent")
            held = [
                faulty_sales(source, self.conform(source, as_delivered(source, stored_sales(self.store, source)), (DELIVERED,)), agents)
                for source in SALES_SOURCES
            ]
            self.store.publish(*QUARANTINE, union_all(*held))
        build_fact(self.store)

    def steps(self) -> dict[str, Callable[[], object]]:
        """What writes each table, by its name."""
        table, publish = self.table, self.store.publish
        calendar = {"dim_date": lambda: self.publish_core("dim_date", dim_date(self.store.spark, *self.calendar))} if self.calendar else {}
        return {
            **{RAW_NAMES[s]: (lambda s=s: self.land(s)) for s in self.sources},
            **calendar,
            "staging_channels": lambda: publish("staging", "staging_channels", staging.staging_channels(table("raw_channels"))),
            "staging_resellers": lambda: publish("staging", "staging_resellers", staging.staging_resellers(table("raw_resellers"))),
            "dim_geography": lambda: self.publish_core("dim_geography", core.dim_geography(table("raw_geography"))),
            "staging_products": lambda: publish(
                "staging", "staging_products", staging.staging_products(table("raw_products"), table("dim_geography"))
            ),
            "dim_channel": lambda: self.publish_core("dim_channel", core.dim_channel(table("staging_channels"))),
            "dim_sales_agent": lambda: self.publish_core("dim_sales_agent", core.dim_sales_agent(table("staging_resellers"))),
            "dim_product": lambda: self.publish_core("dim_product", core.dim_product(table("staging_products"))),
            "staging_customers": self.stage_customers,
            "dim_customer": lambda: publish_customers(self.store),
            **{STAGED_SALES[s]: (lambda s=s: self.stage_sales(s)) for s in SALES_SOURCES},
            "staging_transactions": lambda: stack_sales(self.store),
            "fact_sales": self.publish_fact,
        }

    def run(self, max_parallel_steps: int = 8) -> None:
        """Run the steps that a stopped attempt left, then release all tables."""
        steps = self.steps()

        def step(name: str) -> None:
            if not self.store.written_in(self.name, LAYER_OF[name], name):
                steps[name]()

        # Steps of one wave depend only on earlier waves, so they run as
        # concurrent Spark jobs; waves run in order.
        for wave in LOAD_WAVES:
            with ThreadPoolExecutor(max_workers=max_parallel_steps) as pool:
                errors = [f.exception() for f in [pool.submit(step, name) for name in wave if name in steps]]
            if first := next((e for e in errors if e is not None), None):
                raise first
        landed = {s: self.store.commit_record("raw", RAW_NAMES[s])["meta"]["content"] for s in self.sources}
        self.store.release({"loaded_at": self.loaded_at, "content": landed})


def refresh(
    sources: Sources,
    store: TableStore,
    loaded_at=DEFAULT_LOAD_TIME,
    calendar: tuple[dt.date, dt.date] = (DEFAULT_START, DEFAULT_END),
    max_parallel_steps: int = 8,
    only_changes: bool = False,
    hold_back_faulty: bool = False,
) -> Mart:
    """Load one delivery into the warehouse (first load or repeat load).

    ``max_parallel_steps`` bounds how many independent steps run at once.
    ``only_changes`` says that the sales tables hold new and corrected sales
    only, so customers known from earlier sales stay in their dimension.
    ``hold_back_faulty`` puts sales that fail the row checks into a quarantine
    instead of the fact, from this load on.  A delivery that is refused or
    fails leaves every table as it was.
    """
    delivered = {name: sources[name] for name in SOURCE_SCHEMAS}
    last, now = last_load(store), _load_id(loaded_at)
    if last is not None and now < last["loaded_at"]:
        raise DeliveryError(f"load time {now} is older than {last['loaded_at']}, that of the last delivery")
    if last is not None and now == last["loaded_at"]:
        changed = [name for name, df in delivered.items() if content(df) != last["content"][name]]
        if changed:
            raise DeliveryError(f"load time {now} belongs to a delivery with other rows in {changed}")
        return Mart(store, "unchanged")
    Load(store, "load", delivered, loaded_at, calendar, only_changes, hold_back_faulty).run(max_parallel_steps)
    return Mart(store)


def candidate_dimensions(
    sources: Sources,
    loaded_at=DEFAULT_LOAD_TIME,
    calendar: tuple[dt.date, dt.date] = (DEFAULT_START, DEFAULT_END),
) -> dict[str, DataFrame]:
    """The six dimensions a load of ``sources`` would publish, computed
    without writing anything, so their keys can be checked before (or
    instead of) publishing."""
    spark = sources.spark
    raw = {name: land(name, sources[name], loaded_at) for name in SOURCE_SCHEMAS}
    geography = core.dim_geography(raw["geography"])
    agents = core.dim_sales_agent(staging.staging_resellers(raw["resellers"]))
    return {
        "dim_channel": core.dim_channel(staging.staging_channels(raw["channels"])),
        "dim_sales_agent": agents,
        "dim_product": core.dim_product(staging.staging_products(raw["products"], geography)),
        "dim_customer": core.dim_customer(
            staging.staging_customers(
                raw["customers"], raw["reseller_flat_sales"], raw["reseller_nested_sales"], agents
            )
        ),
        "dim_geography": geography,
        "dim_date": dim_date(spark, *calendar),
    }


def upsert_table(
    store: TableStore,
    layer: str,
    name: str,
    batch: DataFrame,
    keys: list[str],
    value=sale_month,
) -> DataFrame:
    """Upsert ``batch`` into a stored table on ``keys`` and publish the result.

    Stored rows whose key occurs in the batch are replaced by all batch rows;
    with a ``value`` function (sale month by default) only the folders the
    batch touches are rewritten.  A batch that changes the columns fails
    before anything is written; an empty batch leaves the table as it is; on
    a missing target the batch is written as is.
    """
    target = store.read_or_none(layer, name)
    guard_schema(name, target, batch)
    if target is not None and batch.isEmpty():
        return target
    if value is None:
        return store.publish(layer, name, upsert_by_key(target, batch, keys))
    return store.upsert_by_value(layer, name, batch, keys, value)


def incremental_batch(source: DataFrame, target: DataFrame | None, ts: str = "loaded_timestamp") -> DataFrame:
    """Source rows stamped after the target's newest stamp; every row when the
    target is absent, empty or has only null stamps."""
    return newer_than(source, high_watermark(target, ts), ts)
