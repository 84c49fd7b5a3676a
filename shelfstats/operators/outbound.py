"""Build the requests that publish a cycle's changes to the record service and the graph store."""

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    col,
    collect_list,
    expr,
    inline,
    lit,
    map_from_arrays,
    sort_array,
    struct,
)

from shelfstats.frames import labelled_union, empty_dataframe, union_all
from shelfstats.functions.lists import join_codes
from shelfstats.functions.rdf import (
    DEFAULT_NAMESPACE,
    clear_statement,
    delete_statement,
    upsert_statement,
)
from shelfstats.operators.changes import get_changed_records, get_deleted_keys
from shelfstats.operators.ordering import with_row_number
from shelfstats.schemas import CLEAR, DELETE, LOAD, NOTIFY, PUBLISHED_VALUES, REQUESTS

# The only HTTP status that counts as success for each request kind.
OK_STATUS = {NOTIFY: 202, DELETE: 200, CLEAR: 200, LOAD: 200}
LOAD_BATCH_SIZE = 1_000


@dataclass(frozen=True)
class PublishOptions:
    """Targets and settings for publishing a cycle's changes.

    ``initial_import`` runs a one-off full graph reload over ``lanes`` independent lanes and disables notifications.
    """

    services_url: str | None = None
    graph_url: str | None = None
    send_updates: bool = False
    initial_import: bool = False
    namespace: str = DEFAULT_NAMESPACE
    batch_size: int = LOAD_BATCH_SIZE
    lanes: int = 1

    def __post_init__(self) -> None:
        if self.initial_import and not self.graph_url:
            raise ValueError("An initial import needs a graph target")
        if self.lanes < 1:
            raise ValueError("An import needs at least one lane")

    @property
    def kinds(self) -> tuple[str, ...]:
        """The request kinds enabled by these options, in send order."""
        enabled = {
            NOTIFY: self.send_updates and self.services_url and not self.initial_import,
            DELETE: self.graph_url,
            CLEAR: self.initial_import,
            LOAD: self.initial_import,
        }
        return tuple(kind for kind, is_enabled in enabled.items() if is_enabled)


def _notification_fields() -> dict[str, Column]:
    return {
        "recordId": col("biblionumber").cast("string"),
        "homeBranches": join_codes("branches"),
        "availableBranches": join_codes("availability"),
        "numItems": col("items_total").cast("string"),
    }


def notification_payload() -> list[Column]:
    """Extract the copy count and branch lists from a saved request's ``form`` as text; null for non-notifications."""
    fields = {
        "num_items": "numItems",
        "home_branches": "homeBranches",
        "available_branches": "availableBranches",
    }
    return [col("form")[field].alias(name) for name, field in fields.items()]


def build_change_notifications(records: DataFrame) -> DataFrame:
    """Return the four notification form fields for each record. Checkouts are never published."""
    return records.select(
        *(value.alias(name) for name, value in _notification_fields().items())
    )


def render_graph_upserts(records: DataFrame, namespace: str) -> DataFrame:
    """Render one SPARQL ``statement`` per record that replaces the values of its publications."""
    return records.select(
        "biblionumber", upsert_statement(namespace).alias("statement")
    )


def render_graph_deletes(titles: DataFrame, namespace: str) -> DataFrame:
    """Render one SPARQL ``statement`` per title that deletes the values of its publications."""
    return titles.select("biblionumber", delete_statement(namespace).alias("statement"))


def batch_statements(
    records: DataFrame, statement: Column, size: int = LOAD_BATCH_SIZE
) -> DataFrame:
    """Concatenate the records' statements in id order into batches of ``size``, numbered from 1."""
    return _build_batches(
        with_row_number(records, [], ["biblionumber"], "position"), statement, size
    )


def _build_batches(
    records: DataFrame, statement: Column, size: int, *by: str
) -> DataFrame:
    """Batch records by ``position``. Statements are ten times larger, so they are rendered after the shuffle."""
    batched = records.withColumn(
        "batch_no", expr(f"(position - 1) div {size:d} + 1")
    ).repartition(*by, "batch_no")
    sorted_statements = sort_array(
        collect_list(struct("biblionumber", statement.alias("statement")))
    )
    return batched.groupBy(*by, "batch_no").agg(
        F.count("*").alias("n_titles"),
        F.min("biblionumber").alias("first_id"),
        F.max("biblionumber").alias("last_id"),
        array_join(sorted_statements["statement"], "").alias("body"),
    )


def _build_requests(
    df: DataFrame, kind: str, form: dict[str, Column], options: PublishOptions
) -> DataFrame:
    """Add the request columns to rows that describe a title range, and conform them to the ``REQUESTS`` schema."""
    target, url = (
        ("services", options.services_url)
        if kind == NOTIFY
        else ("graph", options.graph_url)
    )
    requests = df.withColumns(
        {
            "request_kind": lit(kind),
            "target": lit(target),
            "url": lit(url).cast("string"),
            "ok_status": lit(OK_STATUS[kind]),
            "form": map_from_arrays(lit(list(form)), array(*form.values())),
        }
    )
    return requests.to(REQUESTS)


def _with_single_title_range(titles: DataFrame) -> DataFrame:
    title_id = col("biblionumber")
    return titles.withColumns(
        {"n_titles": lit(1), "first_id": title_id, "last_id": title_id}
    )


def build_notify_requests(records: DataFrame, options: PublishOptions) -> DataFrame:
    """Build one service notification request per record."""
    return _build_requests(
        _with_single_title_range(records), NOTIFY, _notification_fields(), options
    )


def build_delete_requests(titles: DataFrame, options: PublishOptions) -> DataFrame:
    """Build one graph store request per deleted title. The service is never notified of deletions."""
    return _build_requests(
        _with_single_title_range(titles),
        DELETE,
        {"update": delete_statement(options.namespace)},
        options,
    )


def build_import_requests(
    deleted: DataFrame, records: DataFrame, options: PublishOptions
) -> DataFrame:
    """Build the requests for a full graph load, numbered in send order: deletes, one clear, then all record batches.

    With multiple lanes, ``records`` needs a ``lane`` column. Batches are built per lane and numbered round-robin.
    """
    records_with_lane = (
        records if options.lanes > 1 else records.withColumn("lane", lit(0))
    )
    titles = labelled_union({DELETE: deleted, LOAD: records_with_lane}, "request_kind")
    titles = titles.select("request_kind", "lane", "biblionumber", *PUBLISHED_VALUES)
    titles = with_row_number(
        titles, ["request_kind", "lane"], ["biblionumber"], "position"
    )
    deletes = titles.filter(col("request_kind") == DELETE).withColumnRenamed(
        "position", "request_no"
    )
    clear = deleted.agg((F.count("*") + 1).alias("request_no"))
    loads = _build_batches(
        titles.filter(col("request_kind") == LOAD),
        upsert_statement(options.namespace),
        options.batch_size,
        "lane",
    ).withColumn(
        "request_no",
        clear.scalar() + (col("batch_no") - 1) * options.lanes + col("lane") + 1,
    )
    clear_form = {"update": clear_statement(options.namespace)}
    return union_all(
        [
            build_delete_requests(deletes, options),
            _build_requests(
                clear.withColumn("n_titles", lit(0)), CLEAR, clear_form, options
            ),
            _build_requests(loads, LOAD, {"update": col("body")}, options),
        ]
    )


def route_changes(
    feed: DataFrame, records: DataFrame, options: PublishOptions
) -> DataFrame:
    """Build the requests for one cycle from its change feed and the resulting records."""
    if options.initial_import:
        return build_import_requests(get_deleted_keys(feed), records, options)
    requests = [empty_dataframe(feed.sparkSession, REQUESTS)]
    if NOTIFY in options.kinds:
        requests.append(build_notify_requests(get_changed_records(feed), options))
    if DELETE in options.kinds:
        requests.append(build_delete_requests(get_deleted_keys(feed), options))
    return union_all(requests)


def count_requests_by_options(
    stats: DataFrame, batch_size: int = LOAD_BATCH_SIZE
) -> DataFrame:
    """Count a cycle's requests by kind for all 16 option combinations, given its ``compute_change_stats`` output."""
    counts = {
        NOTIFY: col("n_new") + col("n_updated"),
        DELETE: col("n_deleted"),
        CLEAR: lit(1).cast("bigint"),
        LOAD: ceil(col("n_total") / batch_size),
    }

    def build_row(flags: dict[str, bool]) -> Column:
        try:
            kinds = PublishOptions(
                services_url="services" if flags["has_services"] else None,
                graph_url="graph" if flags["has_graph"] else None,
                send_updates=flags["send_updates"],
                initial_import=flags["initial_import"],
            ).kinds
        except ValueError:
            kinds = None
        return struct(
            *(lit(is_enabled).alias(name) for name, is_enabled in flags.items()),
            lit(kinds is not None).alias("accepted"),
            *(
                (count if kind in (kinds or ()) else lit(0)).alias(f"n_{kind}")
                for kind, count in counts.items()
            ),
        )

    names = ("send_updates", "initial_import", "has_services", "has_graph")
    rows = (
        build_row(dict(zip(names, values, strict=True)))
        for values in product((False, True), repeat=len(names))
    )
    return stats.select(inline(array(*rows)))
