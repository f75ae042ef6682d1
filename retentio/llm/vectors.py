"""Near-duplicate vectors by p-stable hashing of Euclidean distance and exact cosines."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.components import connected_components
from retentio.sources.storage import materialise
from retentio.operators.joins import broadcast_if_small

# Two unit vectors with cosine 0.93 are 0.37 apart. They share one projection's interval with chance 0.85, all
# ten of a table with 0.20, and a table of the twenty with 0.99; random ones share a table's ten with under 0.001.
TABLES, PROJECTIONS, INTERVAL = 20, 10, 2.0
SEED = 11
# Vectors compared at a time; a larger bucket is compared block by block.
BLOCK = 1000
BUCKET = ["label", "size", "table", "code"]


def bucket_codes(unit: np.ndarray) -> np.ndarray:
    """One code per row and table: where random projections of the row fall on a line cut into intervals."""
    random = np.random.default_rng(SEED)
    lines = random.normal(size=(unit.shape[1], TABLES * PROJECTIONS))
    shifts = random.uniform(0, INTERVAL, TABLES * PROJECTIONS)
    cells = np.floor((unit @ lines + shifts) / INTERVAL).astype(np.int64).reshape(len(unit), TABLES, PROJECTIONS)
    factors = random.integers(1, 1 << 62, PROJECTIONS) | 1
    return ((cells * factors).sum(axis=2) >> 31).astype(np.int32)


def _hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for size, rows in batch.groupby("size"):
            vectors = np.stack(rows["vector"].to_numpy()).astype(np.float64)
            unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            yield rows.drop(columns="vector").assign(unit=[u.tobytes() for u in unit], codes=list(bucket_codes(unit)))


def _groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The runs of more than one row with equal keys in sorted batches."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        new = np.ones(len(rows), dtype=bool)
        new[1:] = np.any([rows[k].to_numpy()[1:] != rows[k].to_numpy()[:-1] for k in keys], axis=0)
        starts = np.flatnonzero(new)
        for a, b in zip(starts, starts[1:]):
            if b - a > 1:
                yield rows.iloc[a:b]
        rest = rows.iloc[starts[-1] :] if len(starts) else None
    if rest is not None and len(rest) > 1:
        yield rest


def _linked(least: float):
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _groups(batches, [*BUCKET, "block", "other"]):
            unit = np.frombuffer(b"".join(group["unit"]), dtype=np.float64).reshape(len(group), -1)
            i, j = np.nonzero(np.triu(unit @ unit.T >= least, 1))
            own, table = group["own"].to_numpy(), int(group["table"].iloc[0])
            if group["block"].iloc[0] != group["other"].iloc[0]:
                apart = own[i] != own[j]
                i, j = i[apart], j[apart]
            # A pair that shares several tables counts in the first of them.
            codes = np.stack(group["codes"].to_numpy())[:, :table]
            first = np.array([not (codes[a] == codes[b]).any() for a, b in zip(i, j)], dtype=bool)
            i, j = i[first], j[first]
            if not len(i):
                continue
            nodes, copies = group["node"].to_numpy(), group["copies"].to_numpy()
            n_links = np.bincount(i, copies[j], len(group)) + np.bincount(j, copies[i], len(group))
            # For the components, a link to the first neighbour of each vector and from it to its group is enough.
            yield pd.DataFrame({"node": nodes, "n_links": n_links.astype(np.int64), "neighbour": _forest(i, j, nodes)})

    return link


def _forest(i: np.ndarray, j: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """For every vector of a group, the smallest one that links join it to within the group."""
    label, before = np.argsort(np.argsort(nodes, kind="stable"), kind="stable"), None
    while before is None or (before != label).any():
        before = label.copy()
        np.minimum.at(label, i, before[j])
        np.minimum.at(label, j, label[i])
    return np.sort(nodes)[label]


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.93, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least_cosine``.

    Returns one row per input row: the id, ``n_links`` (other vectors linked to
    it), ``component_id`` (the smallest id it reaches over links) and ``kept``
    (it is that one). Vectors that are null, empty, zero or hold a null or
    non-finite number, and those without a label or id, link with nothing and are
    kept; vectors of different lengths do not link. No rows give no rows.

    Hashing finds about 99 of 100 pairs at the threshold and nearly all closer
    ones; every link is confirmed by its exact cosine. Equal vectors are merged
    first. A bucket of any size is compared in blocks, and only counts and one
    link per vector leave a comparison.
    """
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(
        F.col(id_column).cast("bigint").alias("node"), F.col(label_column).alias("label"),
        F.when(usable, vector).alias("vector"), F.size(vector).alias("size"),
    )
    merged = rows.where("vector is not null").groupBy("label", "size", "vector").agg(F.min("node").alias("node"), F.count("*").alias("copies"))
    merged = materialise(merged)
    label_type = merged.schema["label"].dataType.simpleString()
    hashed = materialise(merged.mapInPandas(_hashed, f"label {label_type}, size int, node bigint, copies bigint, unit binary, codes array<int>"))
    members = hashed.select("*", F.posexplode("codes").alias("table", "code"))
    crowded = members.groupBy(BUCKET).count().where(F.col("count") > BLOCK)
    crowded = materialise(crowded.select(*BUCKET, F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    compared = (
        members.join(broadcast_if_small(crowded), BUCKET, "left")
        .withColumn("own", F.pmod(F.xxhash64("node"), blocks).cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("block", F.least("own", "with")).withColumn("other", F.greatest("own", "with"))
        .drop("with", "blocks")
    )
    keys = [*BUCKET, "block", "other"]
    found = compared.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(_linked(least_cosine), "node bigint, n_links bigint, neighbour bigint")
    found = materialise(found)
    links = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    per_vector = (
        merged.join(links, "node", "left").join(connected_components(found.select("node", "neighbour")), "node", "left")
        .select("label", "size", "vector", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    )
    component = F.coalesce("component_id", "node")
    return rows.join(per_vector, ["label", "size", "vector"], "left").select(
        F.col("node").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("node"), F.lit(True)).alias("kept"),
    )
