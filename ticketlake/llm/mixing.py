"""Mix sources to target weights with exact word budgets, using only built-in Spark functions.

Each document gets a pseudorandom sort key by hashing its id. A source is read in key order, for as many epochs
as needed, until its budget is exhausted, possibly mid-document. This requires a prefix sum of word counts. The
key space is range-partitioned, so the prefix sum is the total of the preceding ranges plus a running sum within
one range, and no single task has to sort an entire source.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from ticketlake.functions.columns import literal_array, literal_map
from ticketlake.llm.corpus import (
    deduplicate_by_key,
    extract_words_with_whitespace,
    unnest_row,
    word_count,
    nest_row,
)
from ticketlake.operators.execution import checkpoint
from ticketlake.operators.joins import join_summary
from ticketlake.operators.ordering import with_row_number

# Each source is partitioned into 2 ** RANGE_BITS key ranges, which are balanced because the keys are uniform.
RANGE_BITS = 12

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    total_ratio: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each document for a mix of ``total_ratio`` times the corpus size.

    ``weights`` is either a mapping of source to weight, with missing sources defaulting to 0, or a sequence that
    is cycled over the sources in code point order. Each source is capped at ``max_epochs`` times its size, and
    any shortfall is redistributed to the other sources by weight. Returns ``doc_id``, ``size``, ``source_size``,
    the source's ``target``, ``taken`` (words sampled, including repeats) and ``source``. For each source,
    ``taken`` sums to the rounded target.

    Null is treated as a separate source and sorts last. Null or empty texts have size 0, and long texts are
    counted in full. Rows with a null id are dropped; for duplicate ids, the row whose text sorts last is used.
    Other columns are ignored, and empty input produces an empty result. Output is deterministic for a given seed.
    """
    return _build_plan(deduplicate_by_key(docs), weights, total_ratio, max_epochs, seed)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total_ratio: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Build the mix described by ``plan_mix``, with one row per document and zero-based ``epoch`` that samples it.

    All columns are preserved, except that an existing ``epoch`` column is overwritten. In each source, the
    ``text`` that exhausts the budget is truncated after the last sampled word.
    """
    docs = deduplicate_by_key(docs)
    plan = (
        _build_plan(docs, weights, total_ratio, max_epochs, seed)
        .where("taken > 0")
        .select("doc_id", "size", "taken")
    )
    epochs = sequence(lit(0), expr("(taken - 1) div size").cast("int"))
    doc_epochs = (
        nest_row(docs).join(plan, "doc_id").withColumn("epoch", explode(epochs))
    )
    text = col("row.text")
    remaining_words = col("taken") - col("epoch") * col("size")
    truncated_text = array_join(
        F.slice(extract_words_with_whitespace(text), 1, remaining_words), ""
    )
    return unnest_row(
        doc_epochs,
        text=when(remaining_words < col("size"), truncated_text).otherwise(text),
        epoch=col("epoch"),
    )


def _build_plan(
    docs: DataFrame, weights: Weights, total_ratio: float, max_epochs: float, seed: int
) -> DataFrame:
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, total_ratio, max_epochs) < 0:
        raise ValueError(
            "A mix needs weights, and neither they nor its ratio or epochs may be negative"
        )
    doc_sizes = checkpoint(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    sort_key = xxhash64(lit(seed), col("doc_id").cast("bigint"))
    keyed_docs = doc_sizes.withColumns(
        {"key": sort_key, "key_range": shiftright(sort_key, 64 - RANGE_BITS)}
    )

    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = _with_targets(_with_weights(sources, weights), total_ratio, max_epochs)
    ranges = keyed_docs.groupBy("source", "key_range").agg(F.sum("size").alias("size"))
    range_start = _preceding_word_count(
        Window.partitionBy("source").orderBy("key_range")
    )
    ranges = join_summary(
        ranges.select("source", "key_range", range_start.alias("range_start")),
        targets,
        ["source"],
    )

    doc_offset = col("range_start") + _preceding_word_count(
        Window.partitionBy("source", "key_range").orderBy("key", "doc_id")
    )
    partial_epoch_words = greatest(
        least(col("last_epoch_words") - doc_offset, "size"), lit(0)
    )
    sampled_words = col("full_epochs") * col("size") + partial_epoch_words
    docs_with_ranges = join_summary(
        keyed_docs, ranges, ["source", "key_range"], "inner"
    )
    return docs_with_ranges.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
    )


def _preceding_word_count(window: WindowSpec) -> Column:
    return F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col("size")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_by_source = {
            source: weight for source, weight in weights.items() if source is not None
        }
        mapped_weight = literal_map(weights_by_source, "double").cast(
            "map<string, double>"
        )[col("source")]
        weight = when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
            coalesce(mapped_weight, lit(0))
        )
        return checkpoint(sources).withColumn("weight", weight)
    weight_index = ((col("position") - 1) % len(weights)).cast("int")
    return with_row_number(sources, ["source"]).withColumn(
        "weight", literal_array(weights, "double")[weight_index]
    )


def _with_targets(
    sources: DataFrame, total_ratio: float, max_epochs: float
) -> DataFrame:
    """Allocate word targets by water-filling: raise the words per unit weight until no more sources hit their cap."""
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        aggregates = [
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ]
        corpus_size, capped_words, uncapped_weight = sources.agg(*aggregates).first()
        if (
            not uncapped_weight
            or (
                next_words_per_weight := (total_ratio * corpus_size - capped_words)
                / uncapped_weight
            )
            <= words_per_weight
        ):
            break
        words_per_weight = next_words_per_weight
    target = least(cap, weight * words_per_weight)
    budgets = sources.withColumns(
        {"target": target, "budget": least(floor(target + 0.5), floor(cap))}
    )
    return budgets.selectExpr(
        "source",
        "source_size",
        "target",
        "budget div greatest(source_size, 1) as full_epochs",
        "budget % greatest(source_size, 1) as last_epoch_words",
    )
