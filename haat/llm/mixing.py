"""Mixing of sources to target weights that change over the training run.

Each source has a weight schedule over training time. Its integral gives the source's
share of all words, and its inverse the time at which a cumulative number of the
source's words is due. Documents are laid end to end per source, repeated where the
target exceeds what the source has, and sorted by the time that they fall on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haat.llm.text import read_table, row_key, take_rows, written
from haat.operators.relational import global_rank, running_sum_within

MOST_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"


def cyclic_schedules(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3 in turn by source name, null last, as schedules.

    Light sources lose weight over the run and heavy ones gain it; the mean over
    the run is the weight itself.
    """
    ranked = global_rank(sources.select("source", F.col("source").isNull().alias("last")), ["last", "source"], "rank")
    weight = ((F.col("rank") - 1) % 3 + 1).cast("double")
    knots = F.array(*(F.struct(F.lit(time).alias("time"), (weight + (weight - 2) * tilt).alias("weight"))
                      for time, tilt in ((0.0, -0.5), (1.0, 0.5))))
    return ranked.select("source", knots.alias("schedule"))


def _segments(schedule: Column) -> Column:
    """Stretches between knots with start, length, weights at both ends and area before them."""
    pairs = F.transform(F.sequence(F.lit(1), F.size(schedule) - 1), lambda i: F.struct(
        schedule[i - 1]["time"].alias("start"), (schedule[i]["time"] - schedule[i - 1]["time"]).alias("length"),
        schedule[i - 1]["weight"].alias("first"), schedule[i]["weight"].alias("last")))
    area = lambda s: s["length"] * (s["first"] + s["last"]) / 2
    return F.transform(pairs, lambda s, i: s.withField("area", area(s)).withField("before", F.aggregate(
        F.slice(pairs, F.lit(1), i), F.lit(0.0), lambda total, x: total + area(x))))


def due_time(segments: Column, demand: Column) -> Column:
    """The training time at which the integral of a schedule reaches ``demand``."""
    reached = F.filter(segments, lambda s: s["before"] <= demand)
    s = F.element_at(reached, F.greatest(F.size(reached), F.lit(1)))
    # first * t + slope / 2 * t^2 = due, solved in the form that also holds for a slope of zero.
    due, slope = demand - s["before"], F.coalesce(F.try_divide(s["last"] - s["first"], s["length"]), F.lit(0.0))
    root = F.sqrt(F.greatest(s["first"] * s["first"] + 2 * slope * due, F.lit(0.0)))
    return s["start"] + F.least(F.coalesce(2 * due / F.nullif(s["first"] + root, F.lit(0.0)), F.lit(0.0)), s["length"])


def source_targets(sources: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add ``target``: words that each source contributes to a mix as large as all sources.

    Shares follow ``weight``. No source gives more than ``most_repeats`` times
    its words; what exceeds that is shared again by weight among the others,
    until no source is above its limit.
    """
    limit = F.col("source_size") * most_repeats
    level, capped = 0.0, -1
    while True:
        # The share per unit of weight that is left when sources at their limit give just that.
        over = (F.col("weight") * level >= limit) if capped >= 0 else F.col("source_size") <= 0
        total, given, weight, now = sources.agg(
            F.sum("source_size"), F.sum(F.when(over, limit)), F.sum(F.when(~over, F.col("weight"))),
            F.count(F.when(over, 1))).first()
        if now == capped or not weight:
            break
        level, capped = ((total or 0) - (given or 0)) / weight, now
    return sources.withColumn("target", F.least(F.col("weight") * level, limit.cast("double")))


def plan_mix(docs: DataFrame, schedules: DataFrame | None = None, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Training times of every document, as many as the mix repeats it, sorted by the first.

    ``docs`` holds doc_id, text and source; ``schedules`` holds source and a list of
    (time, weight) knots from 0 to 1, and defaults to ``cyclic_schedules``. The
    result has doc_id, source, size, source_size, target, ``times`` and ``draw``, a hash of the row. A copy is
    taken if its middle lies before the source's target, so a source misses its
    target by half a document at most. Documents are ordered by a hash within
    their source, so reruns agree. Null texts have no words; a source without words
    or without a schedule gives nothing; null is a source of its own.
    """
    sized = written(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        row_key(docs).alias("draw")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    schedules = cyclic_schedules(sources) if schedules is None else schedules
    segments = schedules.select(F.col("source").alias("named"), _segments(F.col("schedule")).alias("segments"))
    weight = F.aggregate("segments", F.lit(0.0), lambda total, s: total + s["area"])
    weighed = written(sources.join(segments, F.col("source").eqNullSafe(F.col("named")), "left").select(
        "source", "source_size", "segments", F.coalesce(weight, F.lit(0.0)).alias("weight")), "sources")
    targets = source_targets(weighed, most_repeats)

    # Null sources get a key too, so that they can be joined and ranked like the others.
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key")
    placed = running_sum_within(sized.select("*", key), ["key"], ["draw", "doc_id"], "size", "upto")
    joined = placed.join(targets.select(key, "source_size", "target", "segments", "weight"), "key")
    middle = F.col("upto") - F.col("size") / 2
    copies = F.when(F.col("source_size") > 0, F.ceil((F.col("target") - middle) / F.col("source_size"))).otherwise(0)
    demand = lambda k: (middle + k * F.col("source_size")) / F.col("target") * F.col("weight")
    times = F.when(copies > 0, F.transform(
        F.sequence(F.lit(0), F.least(copies, F.lit(most_repeats)).cast("int") - 1),
        lambda k: due_time(F.col("segments"), demand(k)))).otherwise(F.array().cast("array<double>"))
    return joined.select("doc_id", "source", "size", "source_size", "target", "draw", times.alias("times")).orderBy(
        F.array_min("times").asc_nulls_last(), "draw")


def mix_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` in training order, each as often as the mix takes it.

    Repeats of one row share its documents' columns; rows that the mix does not
    take are absent.
    """
    # Equal rows carry the times of all of them, so one of them stands for all.
    times = plan_mix(docs).filter(F.size("times") > 0).groupBy(F.col("draw").alias("row")).agg(
        F.flatten(F.collect_list("times")).alias("all_times"))
    return take_rows(docs, times).withColumn("due", F.explode("all_times")).orderBy("due").select("whole.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its words, its source's words and target, and the words that the mix takes of it."""
    return plan_mix(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.size("times") * F.col("size")).alias("taken"))
