"""Contest reports over hackers, challenges, submissions and difficulty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators.ratings import challenge_hardness
from tidepool.operators.relational import best_score_leaderboard, full_score_entrants
from tidepool.operators.sequences import run_lengths
from tidepool.session import read_table, spread


def contest_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best score per (hacker, challenge) summed per hacker; positive totals of known hackers."""
    return best_score_leaderboard(read_table(spark, tables_dir, "hackers"), read_table(spark, tables_dir, "submissions"))


CONTEST_LEADERBOARD_SQL = """
WITH best AS (
  SELECT hacker_id, challenge_id, max(score) AS m
  FROM submissions WHERE score IS NOT NULL GROUP BY hacker_id, challenge_id),
tot AS (SELECT hacker_id, sum(m) AS total_score FROM best GROUP BY hacker_id HAVING sum(m) > 0)
SELECT h.hacker_id, h.name, CAST(t.total_score AS BIGINT) AS total_score
FROM tot t JOIN hackers h ON h.hacker_id = t.hacker_id
ORDER BY total_score DESC, hacker_id
"""


def full_score_hackers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hackers with a full score on more than one distinct challenge, by that count."""
    return full_score_entrants(
        read_table(spark, tables_dir, "hackers"),
        read_table(spark, tables_dir, "submissions"),
        read_table(spark, tables_dir, "challenges"),
        read_table(spark, tables_dir, "difficulty"),
    )


FULL_SCORE_HACKERS_SQL = """
WITH hits AS (
  SELECT DISTINCT s.hacker_id, s.challenge_id
  FROM submissions s
  JOIN challenges c ON s.challenge_id = c.challenge_id
  JOIN difficulty d ON c.difficulty_level = d.difficulty_level
  WHERE s.score = d.score),
cnt AS (SELECT hacker_id, count(*) AS full_score_challenges FROM hits GROUP BY hacker_id HAVING count(*) > 1)
SELECT h.hacker_id, h.name, CAST(cnt.full_score_challenges AS BIGINT) AS full_score_challenges
FROM cnt JOIN hackers h ON h.hacker_id = cnt.hacker_id
ORDER BY full_score_challenges DESC, hacker_id
"""


def submission_run_lengths(spark: SparkSession, tables_dir: str, bucket_width: int = 1 << 16) -> DataFrame:
    """Per hacker, runs of consecutive submissions (by id) to the same challenge."""
    subs = spread(read_table(spark, tables_dir, "submissions").select("hacker_id", "submission_id", "challenge_id"))
    runs = run_lengths(subs, "hacker_id", "submission_id", "challenge_id", bucket_width=bucket_width)
    return runs.select("hacker_id", "first_submission_id", "challenge_id", "run_length")


SUBMISSION_RUN_LENGTHS_SQL = """
WITH u AS (
  SELECT hacker_id, submission_id, challenge_id, count(*) AS copies
  FROM submissions GROUP BY hacker_id, submission_id, challenge_id),
r AS (
  SELECT *, row_number() OVER (PARTITION BY hacker_id ORDER BY submission_id)
          - row_number() OVER (PARTITION BY hacker_id, challenge_id ORDER BY submission_id) AS g
  FROM u)
SELECT hacker_id, min(submission_id) AS first_submission_id, challenge_id, CAST(sum(copies) AS BIGINT) AS run_length
FROM r GROUP BY hacker_id, challenge_id, g
"""


def challenge_difficulty_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How hard each challenge is for a hacker of average strength, to find challenges with a wrong level."""
    return challenge_hardness(*(read_table(spark, tables_dir, name) for name in ("submissions", "challenges", "difficulty")))
