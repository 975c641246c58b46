"""Mix sources to target weights using Efraimidis-Spirakis sampling of whole documents.

Each source gets a target word count, which is filled with full epochs first. For the remainder,
each document gets an exponentially distributed key divided by its quality weight. Sorting by key
yields a weighted sample without replacement, and the running sum of sizes determines the cutoff.

Only keys and sizes are sorted, in range partitions, so sources can be arbitrarily large. Only one
row per source is joined back to the documents.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabvote.llm.batches import make_text_udf
from tabvote.operators.joins import broadcast_if_small
from tabvote.operators.ordering import with_row_number, with_running_sums
from tabvote.operators.relational import column_named
from tabvote.session import stage_to_parquet

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
SourceWeights = Callable[[DataFrame], DataFrame]

MIN_QUALITY = 1e-6

_WORD_MASK_TABLE = bytes(
    ord(" ") if bytes([byte]).isspace() else ord("w") for byte in range(256)
)
_NON_PROSE_BYTES = b'0123456789!"#$%&()*+/<=>@[\\]^_`{|}~'


def named_weights(weights: Mapping[str | None, float]) -> SourceWeights:
    """Assign weights by source name. Unlisted sources get weight 0."""
    weight = F.lit(0.0)
    for name, value in weights.items():
        weight = F.when(F.col("source").eqNullSafe(name), float(value)).otherwise(
            weight
        )
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> SourceWeights:
    """Assign weights round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        order = [F.col("source").asc_nulls_last()]
        ranked = with_row_number(
            sources.withColumn("all", F.lit(0)), ["all"], order, "place"
        )
        weight = F.lit([float(value) for value in weights])[
            (F.col("place") - 1) % len(weights)
        ]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


@dataclass(frozen=True)
class DataMixture:
    """A weighted mixture of sources over documents ``(doc_id, text, source)``.

    A budget of ``total_share`` times the corpus word count is split across sources by weight. Each
    target is capped at ``max_epochs`` times the source size, and the excess is redistributed to the
    other sources by weight.

    ``quality`` names a column of positive sampling weights. Null, NaN and values below MIN_QUALITY
    are treated as MIN_QUALITY. By default, the weight is the fraction of a text's bytes that are
    not digits or symbols.

    Words are split on ASCII whitespace. Null or blank text has size 0, and a null source is treated
    as its own source. Documents are never truncated: one is included if at least half of it fits,
    so each source ends within half a document of its target. Sampling keys are hashed from id and
    text, so results are deterministic, ids may be null, and duplicate rows share a key and are
    included or excluded together.
    """

    weights: SourceWeights
    total_share: float = 1.0
    max_epochs: float = 4.0
    quality: str | None = None
    seed: int = 0

    def allot(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``size``, its source's size and ``target``, and the words sampled."""
        doc_stats = stage_to_parquet(self._measured(docs, F.col("doc_id")), "sizes")
        return _with_copy_counts(doc_stats, self._plan(doc_stats)).select(
            F.col("carried").alias("doc_id"),
            "size",
            "source_size",
            "target",
            (F.col("copies") * F.col("size")).alias("taken"),
            "copies",
            "source",
        )

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, with one row per document and zero-based ``epoch`` it is in.

        An existing ``epoch`` column in the input is replaced.
        """
        plan = self._plan(stage_to_parquet(self._measured(docs, F.lit(0)), "sizes"))
        doc_stats = self._measured(
            docs, F.struct(*map(column_named, docs.drop("epoch").columns))
        )
        sampled = _with_copy_counts(doc_stats, plan).filter(F.col("copies") > 0)
        epochs = F.sequence(F.lit(0), F.col("copies") - 1)
        return sampled.select("carried.*", F.explode(epochs).alias("epoch"))

    def _measured(self, docs: DataFrame, payload: Column) -> DataFrame:
        text_stats = make_text_udf(
            _compute_text_stats, "struct<size: long, prose: double>"
        )("text")
        quality = (
            F.col(self.quality).cast("double") if self.quality else text_stats["prose"]
        )
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(self.seed), "doc_id", "text"), 12
        )
        exponential = -F.log((hash_bits + 0.5) / 2.0**52)
        key = exponential / F.greatest(F.nanvl(quality, F.lit(0.0)), F.lit(MIN_QUALITY))
        return docs.select(
            payload.alias("carried"),
            "source",
            text_stats["size"].alias("size"),
            key.alias("key"),
        )

    def _plan(self, doc_stats: DataFrame) -> DataFrame:
        """Compute each source's size, target, full epochs and cutoff key for the partial epoch."""
        sources = doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
        targets = stage_to_parquet(self._targets(sources), "targets")
        sizes_by_key = doc_stats.groupBy("source", "key").agg(
            F.sum("size").alias("size")
        )
        running_sizes = with_running_sums(
            sizes_by_key, ["source"], ["key"], {"upto": "size"}
        )
        budget = F.col("target") - F.col("epochs") * F.col("source_size")
        cutoff_keys = (
            _join_on_source(running_sizes, targets)
            .filter((budget > 0) & (F.col("upto") - F.col("size") / 2 <= budget))
            .groupBy("source")
            .agg(F.max("key").alias("last_key"))
        )
        return _join_on_source(targets, cutoff_keys)

    def _targets(self, sources: DataFrame) -> DataFrame:
        """Compute targets by water-filling: min(weight * level, cap), with one shared level.

        Sources saturate in order of cap / weight. Each source gives a candidate level by assuming
        that only the preceding sources are saturated. No candidate exceeds the true level and one
        equals it, so the maximum is used.
        """
        weight = F.greatest("weight", F.lit(0.0))
        cap = F.col("source_size") * self.max_epochs
        columns = {"all": F.lit(0), "weight": weight, "cap": cap.cast("double")}
        weighted = stage_to_parquet(
            self.weights(sources).withColumns(columns), "sources"
        )
        total_budget = self.total_share * (
            weighted.agg(F.sum("source_size")).first()[0] or 0
        )
        running_sums = with_running_sums(
            weighted.filter(F.col("weight") > 0),
            ["all"],
            [F.col("cap") / F.col("weight"), "source"],
            {"caps": "cap", "weights": "weight"},
        )
        remaining_words = total_budget - (F.col("caps") - F.col("cap"))
        remaining_weight = F.col("weights_overall") - F.col("weights") + F.col("weight")
        level = (
            running_sums.agg(F.max(remaining_words / remaining_weight)).first()[0]
            or 0.0
        )
        target = F.least("cap", F.col("weight") * level)
        epochs = F.coalesce(F.floor(F.try_divide(target, "source_size")), F.lit(0))
        return weighted.select(
            "source", "source_size", target.alias("target"), epochs.alias("epochs")
        )


def _compute_text_stats(texts: pa.Array) -> pa.Array:
    raw = texts.cast(pa.binary()).to_pylist()
    word_counts = [
        (b" " + text).translate(_WORD_MASK_TABLE).count(b" w") for text in raw
    ]
    prose_ratios = [
        len(text.translate(None, _NON_PROSE_BYTES)) / max(1, len(text)) for text in raw
    ]
    return pa.StructArray.from_arrays(
        [np.array(word_counts), np.array(prose_ratios)], ["size", "prose"]
    )


def _join_on_source(df: DataFrame, per_source: DataFrame) -> DataFrame:
    lookup = broadcast_if_small(per_source.withColumnRenamed("source", "name"))
    return df.join(lookup, F.col("source").eqNullSafe(F.col("name")), "left").drop(
        "name"
    )


def _with_copy_counts(doc_stats: DataFrame, plan: DataFrame) -> DataFrame:
    in_partial_epoch = F.when(F.col("key") <= F.col("last_key"), 1).otherwise(0)
    return _join_on_source(doc_stats, plan).withColumn(
        "copies", F.col("epochs") + in_partial_epoch
    )
