"""Load a graph store dump into the source table for all graph jobs."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from shelfstats.functions.rdf import DEFAULT_BASE, DEFAULT_NAMESPACE
from shelfstats.operators.ntriples import parse_ntriples
from shelfstats.schemas import STRING, TRIPLES, columns
from shelfstats.sources.graph_store import GraphStore
from shelfstats.sources.versioned import VersionedTable
from shelfstats.workspace import temporary_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadedDump:
    """The persisted result of a load: deduplicated triples with ``n_lines``, quarantined lines, and line counts."""

    triples: DataFrame
    quarantine: DataFrame
    n_good: int
    n_bad: int


def load_dump(
    spark: SparkSession,
    dump_path: str,
    path: str,
    base: str = DEFAULT_BASE,
    namespace: str = DEFAULT_NAMESPACE,
) -> LoadedDump:
    """Atomically overwrite the ``GraphStore`` at ``path`` with the N-Triples files in the folder ``dump_path``.

    Each line is parsed once. Malformed lines produce no triple and go to the ``quarantine`` table under ``path``.
    """
    is_malformed = col("bad_line").isNotNull()
    with temporary_table(
        parse_ntriples(spark.read.text(dump_path).toDF("line"), base, namespace)
    ) as parsed:
        quarantine = VersionedTable(
            spark, f"{path}/quarantine", columns(bad_line=STRING)
        ).replace(parsed.filter(is_malformed))
        deduplicated = (
            parsed.filter(~is_malformed)
            .groupBy(*TRIPLES.names)
            .agg(count("*").alias("n_lines"))
        )
        triples = GraphStore(spark, path).replace(deduplicated)
        n_bad = quarantine.count()
        loaded = LoadedDump(triples, quarantine, parsed.count() - n_bad, n_bad)
    log.info(
        "Loaded %d lines of %s, and set %d bad ones aside",
        loaded.n_good,
        dump_path,
        loaded.n_bad,
    )
    return loaded
