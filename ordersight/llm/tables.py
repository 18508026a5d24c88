"""Intermediate tables on shared storage, and components of a link graph."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.sources.storage import checkpoint_dir, new_token

# Folders written since each ``temporary_tables`` block that is open began, innermost last.
_written: list[list[str]] = []


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove what :func:`materialize` wrote within the block when it ends, except tables to keep.

    Nothing that is still to be computed may depend on those tables.
    """
    _written.append([])
    try:
        yield
    finally:
        jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
        for folder in _written.pop():
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(conf).delete(path, True)


def materialize(df: DataFrame, keep: bool = False) -> DataFrame:
    """Write ``df`` as a Parquet table under the shared checkpoint folder and read it back.

    This cuts the lineage, so a lost executor costs a re-read rather than a recomputation, and the
    table's size on disk is then known to Spark when it chooses between join strategies. With
    ``keep`` the table outlives the innermost block of :func:`temporary_tables`.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/table-{new_token()}"
    scopes = _written[:-1] if keep else _written
    if scopes:
        scopes[-1].append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# Most array elements in a table that is broadcast to spare a shuffle of texts: some tens of megabytes.
BROADCAST_ELEMENTS = 1_000_000


def broadcast_if_small(df: DataFrame, array: str) -> DataFrame:
    """``df`` marked for broadcasting if its rows and their arrays hold few enough elements.

    ``df`` should be materialized. A larger table is returned as it is, for Spark to shuffle.
    """
    elements = df.agg(F.sum(F.size(array) + 1)).first()[0] or 0
    return F.broadcast(df) if elements <= BROADCAST_ELEMENTS else df


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the undirected graph with edges ``(a, b)``: columns ``node``, ``component``.

    ``component`` is the smallest node reachable. Only nodes with a link to another node appear.
    Every node hooks onto its smallest neighbour, chains of hooks are shortened by pointer jumping,
    and the graph contracts to the remaining roots until no edge is left, which takes a number of
    passes logarithmic in the number of nodes. Minima are pre-aggregated before each shuffle, so a
    node with very many links does not gather them in one task.
    """
    with temporary_tables(links.sparkSession):
        return materialize(_contracted(links), keep=True)


def _contracted(links: DataFrame) -> DataFrame:
    edges = materialize(links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).where("hi <> lo"))
    members = edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).limit(0)
    while not edges.isEmpty():
        roots, open_chains = materialize(edges.groupBy("hi").agg(F.min("lo").alias("root"))), True
        while open_chains:
            # two steps up at a time; a chain is open while its node could take both
            above = roots.join(_renamed(roots, "root", "above"), "root", "left").join(_renamed(roots, "above", "top"), "above", "left")
            stepped = materialize(above.select("hi", F.coalesce("top", "above", "root").alias("root"), F.col("top").isNotNull().alias("open")))
            roots, open_chains = stepped.select("hi", "root"), stepped.agg(F.max("open")).first()[0]
        members = (
            members.join(_renamed(roots, "component", "root"), "component", "left")
            .select("node", F.coalesce("root", "component").alias("component"))
            .unionByName(_renamed(roots, "node", "component"))
        )
        edges = materialize(
            edges.join(roots, "hi")
            .join(_renamed(roots, "lo", "lo_root"), "lo", "left")
            .select(F.col("root").alias("x"), F.coalesce("lo_root", "lo").alias("y"))
            .where("x <> y")
            .select(F.greatest("x", "y").alias("hi"), F.least("x", "y").alias("lo"))
            .distinct()
        )
    return members


def _renamed(roots: DataFrame, node: str, root: str) -> DataFrame:
    return roots.select(F.col("hi").alias(node), F.col("root").alias(root))
