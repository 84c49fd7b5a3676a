"""Partition titles into lanes whose graph updates can be sent independently.

Updates for two titles conflict only if a publication matches both. Titles linked in this way, directly or
transitively, form a connected component, or *group*. If each group stays in one lane and each lane preserves id order,
the final graph is the same regardless of how the lanes interleave.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit

from shelfstats.operators.connectivity import find_connected_components
from shelfstats.operators.graph import join_records_to_subjects
from shelfstats.operators.ordering import with_running_totals
from shelfstats.operators.skew import lookup_join
from shelfstats.workspace import materialize


def with_group_id(triples: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``group_id``, the minimum id in each title's group. The component search covers only the few linked titles."""
    matches = materialize(
        join_records_to_subjects(triples, records.select("biblionumber"))
    )
    id_bounds = matches.groupBy("subject").agg(
        F.min("biblionumber").alias("least"), F.max("biblionumber").alias("most")
    )
    edges = lookup_join(
        matches, id_bounds.filter(col("least") < col("most")), "subject"
    ).select("biblionumber", "least")
    components = find_connected_components(edges).toDF("biblionumber", "group_id")
    return records.join(components, "biblionumber", "left").withColumn(
        "group_id", coalesce("group_id", "biblionumber")
    )


def with_lane(triples: DataFrame, records: DataFrame, n_lanes: int) -> DataFrame:
    """Add each title's ``group_id`` and zero-based ``lane``.

    The cumulative title count is split into equal ranges, and each group is assigned by its start offset. A lane
    therefore exceeds its even share by less than the size of the largest group, regardless of skew.
    """
    grouped = materialize(with_group_id(triples, records))
    group_sizes = grouped.groupBy("group_id").count()
    n_titles = max(grouped.count(), 1)
    cumulative_sizes = with_running_totals(
        group_sizes, [], ["group_id"], {"n_up_to": col("count")}
    )
    lane = call_function(
        "div", (col("n_up_to") - col("count")) * n_lanes, lit(n_titles)
    ).cast("int")
    return lookup_join(
        grouped, cumulative_sizes.select("group_id", lane.alias("lane")), "group_id"
    )
