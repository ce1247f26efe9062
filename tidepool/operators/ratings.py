"""Strength of people and hardness of tasks, estimated together from who solved what."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.session import written

#: Pairs in one partition, which every round reads again.
PARTITION_PAIRS = 250_000
#: Hardnesses of up to this many tasks, some 30 MB, are sent to every executor; more are joined as Spark sees fit.
FEW_TASKS = 1_000_000


def _improved(rated: DataFrame, key: str, value: str, sign: int) -> DataFrame:
    """One Newton step for every ``value`` of ``key``, of at most 1, so that it can't run away where the curve is flat."""
    chance = F.lit(1.0) / (1 + F.exp(F.col("hardness") - F.col("strength")))
    sums = rated.groupBy(key, value).agg(F.sum(F.col("solved") - chance).alias("excess"), F.sum(chance * (1 - chance)).alias("curvature"))
    step = (sign * F.col("excess") - F.col(value)) / (1 + F.col("curvature"))
    return sums.select(key, (F.col(value) + F.greatest(F.lit(-1.0), F.least(F.lit(1.0), step))).alias(value), F.col(value).alias("before"))


def solve_ratings(pairs: DataFrame, person: str, task: str, tolerance: float = 1e-8, max_rounds: int = 200) -> tuple[DataFrame, DataFrame]:
    """``(person, strength)`` and ``(task, hardness)`` from one row per person and task, with ``solved`` as 0 or 1.

    A task is solved with the chance ``1 / (1 + exp(hardness - strength))``. The
    values are the likeliest ones, less half the sum of their squares, which
    keeps people who solved all or nothing finite and makes the answer unique.

    Rounds improve all strengths, then all hardnesses. The pairs are dealt out by
    person once and stay where they are; a round moves only strengths, hardnesses
    and each partition's sums per task, so a task that everybody tried needs no room of its own.
    Moving all values together changes no chance and would settle slowly; each
    round therefore takes their common mean out. Rounds end when no value moves by ``tolerance``.
    """
    pairs = written(pairs.select(person, task, F.col("solved").cast("double").alias("solved")), "rated-pairs")
    tasks = written(pairs.select(task).distinct().withColumn("hardness", F.lit(0.0)), "hardnesses")
    send = F.broadcast if tasks.count() <= FEW_TASKS else lambda values: values
    dealt = pairs.repartition(2 + pairs.count() // PARTITION_PAIRS, person).persist(StorageLevel.DISK_ONLY)
    strengths = dealt.select(person).distinct().withColumn("strength", F.lit(0.0))

    def rated() -> DataFrame:
        return dealt.join(strengths.select(person, "strength"), person).join(send(tasks.select(task, "hardness")), task)

    try:
        for _ in range(max_rounds):
            strengths = written(_improved(rated(), person, "strength", 1), "strengths")
            tasks = written(_improved(rated(), task, "hardness", -1), "hardnesses")
            values = strengths.select(F.col("strength").alias("value"), "before").unionByName(tasks.select(F.col("hardness").alias("value"), "before"))
            mean, low, high = values.agg(F.avg("value"), F.min(F.col("value") - F.col("before")), F.max(F.col("value") - F.col("before"))).first()
            mean = mean or 0.0
            strengths = strengths.select(person, (F.col("strength") - mean).alias("strength"))
            tasks = tasks.select(task, (F.col("hardness") - mean).alias("hardness"))
            if max(abs((low or 0.0) - mean), abs((high or 0.0) - mean)) < tolerance:
                return strengths, tasks
    finally:
        dealt.unpersist()
    raise RuntimeError(f"ratings did not settle in {max_rounds} rounds")


def challenge_hardness(submissions: DataFrame, challenges: DataFrame, difficulty: DataFrame) -> DataFrame:
    """``challenge_id, difficulty_level, hackers, solved, solve_chance`` of every challenge with a known level that somebody tried.

    ``solve_chance`` is that of a hacker of average strength. A pair of hacker
    and challenge counts once, as solved if any of its scores is the level's full one.
    """
    levels = challenges.select("challenge_id", "difficulty_level").join(difficulty.withColumnRenamed("score", "full_score"), "difficulty_level")
    tried = submissions.select("hacker_id", "challenge_id", "score").join(levels, "challenge_id")
    full = F.coalesce(F.col("score") == F.col("full_score"), F.lit(False)).cast("int")
    pairs = written(tried.groupBy("hacker_id", "challenge_id", "difficulty_level").agg(F.max(full).alias("solved")), "tried-challenges")
    _, hardness = solve_ratings(pairs, "hacker_id", "challenge_id")
    counts = pairs.groupBy("challenge_id", "difficulty_level").agg(F.count("*").alias("hackers"), F.sum("solved").alias("solved"))
    return counts.join(hardness, "challenge_id").select(
        "challenge_id", "difficulty_level", "hackers", "solved", (1 / (1 + F.exp("hardness"))).alias("solve_chance")
    )
