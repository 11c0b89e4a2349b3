"""Mix data sources into a single training order, with weights that vary over the course of training.

A source's schedule gives its weight at evenly spaced points from the start of training to the end, with
linear interpolation in between. The schedule's integral determines how many words the source contributes, and
its shape determines when. Each source's documents are read in the same seeded order every epoch. A document is
scheduled at the point where the source's cumulative demand reaches the document's midpoint.

A document's size is its word count, split on ASCII whitespace. Documents are never truncated, so a
source misses its target by at most half a document. Texts that are null or have no words have size 0 and are
never selected. Null is a valid source. Duplicate rows and rows with null ids count as separate documents.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode_outer,
    regexp_count,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from millwright.llm.corpus import ROW_KEY, id_as_long, require, row_key, to_utf8_bytes
from millwright.llm.scratch import Materializer, scratch_tables
from millwright.operators.joins import lookup_join
from millwright.operators.ordered import with_row_number
from millwright.session import materialize, get_shuffle_partitions

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_HASH_RANGE = 2**40


@dataclass(frozen=True)
class Curriculum:
    """Equal-length weight schedules and a transform that assigns a ``schedule`` index to each ``source``."""

    schedules: Sequence[Sequence[float]]
    assign: Callable[[DataFrame], DataFrame]

    def __post_init__(self):
        lengths = {len(schedule) for schedule in self.schedules}
        require(
            len(lengths) == 1 and min(lengths) >= 2,
            "Schedules need the same number of weights, two or more.",
        )
        require(
            all(weight >= 0 for row in self.schedules for weight in row),
            "Weights cannot be negative.",
        )

    @classmethod
    def by_name(cls, schedules: Mapping[str | None, Sequence[float]]) -> Curriculum:
        """Assign schedules by source name. Unlisted sources are excluded from the mix."""

        def assign(sources: DataFrame) -> DataFrame:
            cases = [
                when(col("source").eqNullSafe(name), index)
                for index, name in enumerate(schedules)
            ]
            return sources.withColumn("schedule", coalesce(*cases))

        return cls(list(schedules.values()), assign)

    @classmethod
    def in_turn(cls, schedules: Sequence[Sequence[float]]) -> Curriculum:
        """Assign schedules round-robin to the sources, sorted by code point with nulls last."""

        def assign(sources: DataFrame) -> DataFrame:
            ranked = with_row_number(sources, [asc_nulls_last("source")], "schedule")
            return ranked.withColumn(
                "schedule", ((col("schedule") - 1) % len(schedules)).cast("int")
            )

        return cls(schedules, assign)


@dataclass(frozen=True)
class Mixer:
    """Samples ``budget`` times the corpus word count, reading each source at most ``max_epochs`` times.

    An exhausted source's shortfall is redistributed to the other sources in proportion to their weights.
    """

    curriculum: Curriculum
    budget: float = 1.0
    max_epochs: int = 1
    seed: int = 0
    id_col: str = "doc_id"
    text_col: str = "text"
    source_col: str = "source"

    def __post_init__(self):
        require(
            self.budget >= 0 and self.max_epochs >= 1,
            "A mix needs a budget of 0 or more, and at least one epoch.",
        )

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return one row per input row: ``doc_id``, ``size``, ``source_size``, the source's ``target``, the words
        ``taken`` across all epochs, and the ``positions`` of its copies as word offsets from the start of training.
        """
        return self._place(docs).drop(*ROW_KEY)

    def mix(self, docs: DataFrame) -> DataFrame:
        """Return each input row once per time it is selected, range-partitioned and sorted in training order.

        Rows with the same id, text and source share a row key, so an arbitrary one is used for all their copies.
        """
        placements = self._place(docs).select(
            *ROW_KEY, posexplode_outer("positions").alias("copy", "position")
        )
        key_counts = placements.groupBy(ROW_KEY).agg(
            count_if(coalesce("copy", lit(0)) == 0).alias("rows")
        )
        duplicate_keys = materialize(key_counts.filter("rows > 1").select(ROW_KEY))
        rows = docs.select(struct("*").alias("row"), *self._identity(docs))
        if not duplicate_keys.isEmpty():
            deduplicated = lookup_join(
                rows, duplicate_keys, ROW_KEY, "left_semi"
            ).dropDuplicates(ROW_KEY)
            rows = lookup_join(rows, duplicate_keys, ROW_KEY, "left_anti").unionByName(
                deduplicated
            )
        copies = lookup_join(
            rows, placements.dropna(subset="position").drop("copy"), ROW_KEY, "inner"
        )
        sort_cols = ["position", *ROW_KEY]
        return (
            copies.repartitionByRange(*sort_cols)
            .sortWithinPartitions(sort_cols)
            .select("row.*")
        )

    def _identity(self, docs: DataFrame) -> list[Column]:
        """Build the row key. The tag includes the source, as the same id and text can occur in several sources."""
        return row_key(
            id_as_long(docs, self.id_col),
            struct(to_utf8_bytes(self.text_col), self._origin()),
        )

    def _origin(self) -> Column:
        """Wrap the source in a struct to make it a null-safe join key."""
        return struct(col(self.source_col).cast("string").alias("source")).alias(
            "origin"
        )

    def _place(self, docs: DataFrame) -> DataFrame:
        size = regexp_count(
            to_utf8_bytes(self.text_col).cast("string"), lit(WORD_PATTERN)
        ).cast("long")
        with scratch_tables(docs.sparkSession) as persist:
            doc_id = id_as_long(docs, self.id_col).alias("doc_id")
            doc_sizes = persist(
                docs.select(
                    doc_id, *self._identity(docs), self._origin(), size.alias("size")
                )
            )
            sources = self._targets(doc_sizes, persist)
            rates = [
                col("rates")[knot] for knot in range(len(self.curriculum.schedules[0]))
            ]
            total_rates = [
                lit(total or 0.0) for total in sources.agg(*map(F.sum, rates)).first()
            ]
            joined = lookup_join(self._queue(doc_sizes), sources, ["origin"], "inner")
            midpoint = col("before") + col("size") / 2
            midpoints = array(
                *(
                    midpoint + epoch * col("source_size")
                    for epoch in range(self.max_epochs)
                )
            )
            selected = F.filter(
                midpoints, lambda offset: (offset < col("target")) & (col("size") > 0)
            )
            times = transform(
                selected, lambda offset: _inverse_cumulative_demand(offset, rates)
            )
            positions = transform(
                times, lambda time: F.round(_cumulative_demand(time, total_rates), 3)
            )
            plan = joined.withColumn("positions", positions).withColumn(
                "taken", F.size("positions") * col("size")
            )
            columns = ["doc_id", "size", "source_size", "target", "taken", "positions"]
            return materialize(plan.select(*ROW_KEY, *columns))

    def _targets(self, doc_sizes: DataFrame, persist: Materializer) -> DataFrame:
        """Compute each source's size, target and ``rates`` (its schedule, scaled to integrate to the target)."""
        totals = persist(
            doc_sizes.groupBy("origin")
            .agg(F.sum("size").alias("source_size"))
            .select("*", "origin.source")
        )
        schedules = lit(
            [
                [float(weight) for weight in schedule]
                for schedule in self.curriculum.schedules
            ]
        )
        knots = range(len(self.curriculum.schedules[0]))
        weights = [
            coalesce(get(schedules, "schedule")[knot], lit(0.0)) for knot in knots
        ]
        sources = persist(
            self.curriculum.assign(totals).withColumn(
                "weight", _cumulative_demand(lit(1.0), weights)
            )
        )
        weight = col("weight")
        capacity = (col("source_size") * self.max_epochs).cast("double")
        # Water-filling: raise the words per unit of weight until no additional source reaches its capacity.
        level, prev_num_capped = 0.0, -1
        while True:
            capped = (weight > 0) & (weight * level >= capacity)
            total_words, capped_words, uncapped_weight, num_capped = sources.agg(
                F.sum("source_size"),
                F.sum(when(capped, capacity)),
                F.sum(when(~capped, weight)),
                count_if(capped),
            ).first()
            if num_capped <= prev_num_capped or not uncapped_weight:
                break
            level = (self.budget * total_words - (capped_words or 0)) / uncapped_weight
            prev_num_capped = num_capped
        target = least(capacity, weight * level)
        rates = array(
            *(coalesce(try_divide(target * knot, weight), lit(0.0)) for knot in weights)
        )
        return sources.select(
            "origin", "source_size", target.alias("target"), rates.alias("rates")
        )

    def _queue(self, doc_sizes: DataFrame) -> DataFrame:
        """Add ``before``, the cumulative word count of the preceding documents in the same source.

        Documents are ordered by a uniform hash, so equal hash ranges split any source into balanced blocks.
        Row-level windows are partitioned by block, and the per-source window only processes block totals.
        """
        block_width = _HASH_RANGE // get_shuffle_partitions(doc_sizes.sparkSession) + 1
        hashed = doc_sizes.withColumn(
            "draw", pmod(xxhash64(lit(self.seed), *ROW_KEY), lit(_HASH_RANGE))
        )
        hashed = hashed.withColumn("block", floor(col("draw") / block_width))
        totals = hashed.groupBy("origin", "block").agg(F.sum("size").alias("words"))
        block_offset = F.sum("words").over(
            Window.partitionBy("origin").orderBy("block")
        ) - col("words")
        blocks = hashed.join(
            totals.select("origin", "block", block_offset.alias("earlier")),
            ["origin", "block"],
        )
        block_window = Window.partitionBy("origin", "block").orderBy("draw", *ROW_KEY)
        running_total = F.sum("size").over(
            block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return blocks.withColumn("before", col("earlier") + running_total - col("size"))


def _clamp(value: Column, upper_bound: Column) -> Column:
    return least(greatest(value, lit(0.0)), upper_bound)


def _cumulative_demand(time: Column, rates: Sequence[Column]) -> Column:
    """Integrate the piecewise linear ``rates`` from 0 to ``time``, which is at most 1."""
    num_segments, terms = len(rates) - 1, []
    for segment, (start_rate, end_rate) in enumerate(zip(rates, rates[1:])):
        elapsed = _clamp(time * num_segments - segment, lit(1.0))
        terms.append(elapsed * (start_rate + (end_rate - start_rate) * elapsed / 2))
    return reduce(add, terms) / num_segments


def _inverse_cumulative_demand(demand: Column, rates: Sequence[Column]) -> Column:
    """Invert ``_cumulative_demand``, using a form of the quadratic formula that also holds for a constant rate."""
    num_segments = len(rates) - 1
    terms = []
    remaining = demand * (len(rates) - 1)
    for start_rate, end_rate in zip(rates, rates[1:]):
        area = (start_rate + end_rate) / 2
        root = sqrt(
            greatest(
                start_rate * start_rate + 2 * (end_rate - start_rate) * remaining,
                lit(0.0),
            )
        )
        terms.append(
            when(remaining <= 0, 0.0)
            .when(remaining >= area, 1.0)
            .otherwise(2 * remaining / (start_rate + root))
        )
        remaining = remaining - area
    return reduce(add, terms) / num_segments
