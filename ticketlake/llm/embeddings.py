"""Near-duplicate detection for embeddings using locality-sensitive (spherical-cap) filters.

Each vector is list-decoded against several random product codes to find all nearby directions, which are its
filters. Vectors are joined on those filters, and exact cosine similarities are computed within each filter's
bucket. The codes scale with the table, so unrelated vectors rarely collide, and a vector is only shuffled to
buckets that contain other vectors.

Pairs are never materialized as rows. Identical vectors are deduplicated first, large buckets are split into
tiles that are compared pairwise, and each comparison returns a count and one edge per vector. A pair is
counted only in its first common filter.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ticketlake.llm.corpus import fingerprint, deduplicate_by_key, with_component_id
from ticketlake.llm.product_code import ProductCode, generate_random_codes, l2_normalize
from ticketlake.llm.words import to_list_array, combine_hashes, counts_to_offsets
from ticketlake.operators.components import label_components
from ticketlake.operators.execution import checkpoint
from ticketlake.operators.joins import join_summary

# Number of directions in each code, per vector in the table.
DIRECTIONS_PER_VECTOR = 32

# Number of vectors list-decoded per batch.
DECODE_BATCH_ROWS = 1_024


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    tile_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Cluster the rows of a table with ``vec_id`` and ``embedding`` by cosine similarity.

    Returns ``vec_id``, ``n_links`` (the number of matching vectors), ``component_id`` (the smallest id in the
    connected component) and ``kept`` (true for that smallest id). Pairs below the threshold never match. A pair
    exactly at the threshold is found with probability about ``recall`` regardless of table size, and more
    similar pairs with higher probability.

    Vectors that are null, empty or zero, or contain a null or non-finite element, never match, nor do vectors
    of different lengths. Rows with a null id are dropped; for duplicate ids, the row whose vector sorts last
    is used. Other columns are ignored, and empty input produces an empty result.
    """
    if not (0 < threshold < 1 and 0 < recall < 1 and tile_rows > 0):
        raise ValueError(
            "The threshold and the recall must lie between 0 and 1, and tiles need a size"
        )
    vectors = deduplicate_by_key(
        vectors.select(col("vec_id").cast("bigint"), "embedding"), "vec_id", "embedding"
    )
    is_valid = forall("embedding", lambda x: F.abs(x) < float("inf")) & exists(
        "embedding", lambda x: x != 0
    )
    vectors = vectors.withColumn("digest", when(is_valid, fingerprint("embedding")))
    distinct_vectors = checkpoint(_with_lsh_filters(vectors, threshold, recall, seed))
    cells = (
        _assign_cells(distinct_vectors, tile_rows)
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    matches = cells.mapInArrow(
        partial(_verify_candidates, threshold=threshold),
        "leader bigint, root bigint, n_links bigint",
    )
    matches = checkpoint(
        matches.groupBy("leader", "root").agg(F.sum("n_links").alias("n_links")),
        free_shuffles=True,
    )

    match_counts = matches.groupBy("leader").agg(F.sum("n_links").alias("n_links"))
    representatives = join_summary(
        distinct_vectors.select("digest", "leader", "copies"), match_counts, ["leader"]
    )
    members = join_summary(
        vectors.select("vec_id", "digest"), representatives, ["digest"]
    ).selectExpr(
        "vec_id",
        "coalesce(leader, vec_id) as leader",
        "coalesce(n_links, 0) + coalesce(copies - 1, 0) as n_links",
    )
    clustered = with_component_id(
        members, "leader", matches.select("leader", "root").where("leader != root")
    )
    return clustered.selectExpr(
        "vec_id", "n_links", "component_id", "vec_id = component_id as kept"
    )


def _with_lsh_filters(
    vectors: DataFrame, threshold: float, recall: float, seed: int
) -> DataFrame:
    """Return each distinct valid vector with its ``leader`` (smallest id), ``copies`` (row count) and ``filters``."""
    n_directions = DIRECTIONS_PER_VECTOR * max(vectors.count(), 1)
    # Codes are deterministic given the seed. Each Python worker caches them in this broadcast value across tasks.
    code_cache = vectors.sparkSession.sparkContext.broadcast({})

    def get_codes(dimensions: int) -> list[ProductCode]:
        if dimensions not in code_cache.value:
            code_cache.value.clear()
            code_cache.value[dimensions] = generate_random_codes(
                dimensions, n_directions, threshold, recall, seed
            )
        return code_cache.value[dimensions]

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["embedding"].value_lengths().to_numpy()
            for dimensions in np.unique(lengths).tolist():
                for chunk in pa.Table.from_batches(
                    [batch.filter(lengths == dimensions)]
                ).to_batches(DECODE_BATCH_ROWS):
                    values = (
                        chunk["embedding"].flatten().to_numpy().reshape(-1, dimensions)
                    )
                    yield chunk.append_column(
                        "filters",
                        _compute_lsh_filters(
                            l2_normalize(values), get_codes(dimensions)
                        ),
                    )

    distinct_vectors = (
        vectors.where(col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("leader"),
            count("*").alias("copies"),
            any_value("embedding").alias("embedding"),
        )
    )
    schema_fields = [f"{name} {dtype}" for name, dtype in distinct_vectors.dtypes]
    return distinct_vectors.mapInArrow(
        decode_batches, ", ".join([*schema_fields, "filters array<bigint>"])
    )


def _compute_lsh_filters(vectors: np.ndarray, codes: list[ProductCode]) -> pa.ListArray:
    """Return each vector's filter ids, hashed from the vector dimensionality, code index and direction."""
    row_indices, directions = zip(*(code.list_decode(vectors) for code in codes))
    filter_indices = np.concatenate(
        [ids * len(codes) + code_index for code_index, ids in enumerate(directions)]
    ).astype(np.uint64)
    filter_ids = combine_hashes(filter_indices, np.uint64(vectors.shape[1])).view(
        np.int64
    )
    row_indices = np.concatenate(row_indices)
    return to_list_array(
        filter_ids[np.argsort(row_indices, kind="stable")], np.bincount(row_indices)
    )


def _assign_cells(distinct_vectors: DataFrame, tile_rows: int) -> DataFrame:
    """Return one row per vector and ``cell``, where a cell is a pair of tiles within one filter's bucket."""
    postings = distinct_vectors.select("leader", explode("filters").alias("bucket"))
    bucket_sizes = postings.groupBy("bucket").count().where("count > 1")
    tile_counts = bucket_sizes.select(
        "bucket", ceil(col("count") / tile_rows).alias("n_tiles")
    )
    shared_buckets = (
        join_summary(postings, tile_counts, ["bucket"], "inner")
        .groupBy("leader")
        .agg(sort_array(collect_list(struct("bucket", "n_tiles"))).alias("shared"))
    )
    tile_assignments = (
        distinct_vectors.join(shared_buckets, "leader")
        .select("*", posexplode("shared").alias("place", "here"))
        .withColumn("tile", pmod(xxhash64("leader"), col("here.n_tiles")))
        .withColumn("other", explode(sequence(lit(0), col("here.n_tiles") - 1)))
    )
    return tile_assignments.selectExpr(
        "xxhash64(here.bucket, least(tile, other), greatest(tile, other)) as cell",
        "tile <= other as on_left",
        "tile >= other as on_right",
        "leader",
        "copies",
        "embedding",
        "slice(shared.bucket, 1, place) as earlier",
    )


def _rebatch_by_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by cell so that no cell spans multiple batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        cells = combined["cell"].to_numpy()
        last_cell_start = int(np.searchsorted(cells, cells[-1]))
        pending = [combined.slice(last_cell_start)]
        if last_cell_start:
            yield combined.slice(0, last_cell_start)
    yield from pending


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield the match count and local component ``root`` of each vector with new matches in a cell."""
    for batch in _rebatch_by_cell(batches):
        cells, leaders, copies = (
            batch[name].to_numpy() for name in ("cell", "leader", "copies")
        )
        values = batch["embedding"].flatten().to_numpy()
        offsets = counts_to_offsets(batch["embedding"].value_lengths())
        on_left, on_right = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("on_left", "on_right")
        )
        n_links = np.zeros(len(batch), np.int64)
        roots = np.arange(len(batch))
        for start, stop in pairwise(
            [0, *np.flatnonzero(cells[1:] != cells[:-1]) + 1, len(batch)]
        ):
            vectors = l2_normalize(
                values[offsets[start] : offsets[stop]].reshape(stop - start, -1)
            )
            left = np.flatnonzero(on_left[start:stop])
            right = np.flatnonzero(on_right[start:stop])
            adjacency = np.zeros((stop - start, stop - start), bool)
            adjacency[left[:, None], right] = (
                vectors[left] @ vectors[right].T >= threshold
            )
            np.fill_diagonal(adjacency, False)
            if adjacency.any():
                adjacency = (adjacency | adjacency.T) & ~_share_earlier_filter(
                    batch["earlier"][start:stop]
                )
                n_links[start:stop] = adjacency @ copies[start:stop]
                roots[start:stop] = start + label_components(
                    stop - start, *np.nonzero(adjacency)
                )
        yield pa.record_batch(
            {"leader": leaders, "root": leaders[roots], "n_links": n_links}
        ).filter(n_links > 0)


def _share_earlier_filter(earlier_filters: pa.ListArray) -> np.ndarray:
    """Return a boolean matrix marking the pairs of vectors that share an earlier filter."""
    _, column_indices, filter_counts = np.unique(
        earlier_filters.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    incidence = np.zeros((len(earlier_filters), len(filter_counts)), bool)
    incidence[
        np.repeat(
            np.arange(len(earlier_filters)), np.diff(earlier_filters.offsets.to_numpy())
        ),
        column_indices,
    ] = True
    shared_incidence = incidence[:, filter_counts > 1].astype(np.float32)
    return shared_incidence @ shared_incidence.T > 0
