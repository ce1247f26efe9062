"""References between tables: copies carry no keys, so nothing else stops a row from pointing nowhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.relational import orphan_counts
from tidepool.session import read_table

#: Child column and the parent column it refers to.
REFERENCES = {
    "submissions.hacker_id": "hackers.hacker_id",
    "submissions.challenge_id": "challenges.challenge_id",
    "challenges.hacker_id": "hackers.hacker_id",
    "challenges.difficulty_level": "difficulty.difficulty_level",
    "city.CountryCode": "country.Code",
    "source_records.account_id": "customers.CustomerID",
    "cust_mstr_files.CustomerID": "customers.CustomerID",
}


def copied_table_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reference between two tables, how many child rows have no key or one that no parent row has."""
    checks = []
    for child, parent in REFERENCES.items():
        (child_table, key), (parent_table, parent_key) = child.split("."), parent.split(".")
        counts = orphan_counts(read_table(spark, tables_dir, child_table), key, read_table(spark, tables_dir, parent_table), parent_key)
        checks.append(counts.select(F.lit(child).alias("child"), F.lit(parent).alias("parent"), "*"))
    return reduce(DataFrame.unionByName, checks)


COPIED_TABLE_KEY_CHECK_SQL = """
WITH c AS (
  SELECT 'submissions.hacker_id' AS child, 'hackers.hacker_id' AS parent, CAST(hacker_id AS VARCHAR) AS k FROM submissions
  UNION ALL SELECT 'submissions.challenge_id', 'challenges.challenge_id', CAST(challenge_id AS VARCHAR) FROM submissions
  UNION ALL SELECT 'challenges.hacker_id', 'hackers.hacker_id', CAST(hacker_id AS VARCHAR) FROM challenges
  UNION ALL SELECT 'challenges.difficulty_level', 'difficulty.difficulty_level', CAST(difficulty_level AS VARCHAR) FROM challenges
  UNION ALL SELECT 'city.CountryCode', 'country.Code', CountryCode FROM city
  UNION ALL SELECT 'source_records.account_id', 'customers.CustomerID', CAST(account_id AS VARCHAR) FROM source_records
  UNION ALL SELECT 'cust_mstr_files.CustomerID', 'customers.CustomerID', CAST(CustomerID AS VARCHAR) FROM cust_mstr_files),
p AS (
  SELECT 'hackers.hacker_id' AS parent, CAST(hacker_id AS VARCHAR) AS k FROM hackers
  UNION SELECT 'challenges.challenge_id', CAST(challenge_id AS VARCHAR) FROM challenges
  UNION SELECT 'difficulty.difficulty_level', CAST(difficulty_level AS VARCHAR) FROM difficulty
  UNION SELECT 'country.Code', Code FROM country
  UNION SELECT 'customers.CustomerID', CAST(CustomerID AS VARCHAR) FROM customers)
SELECT child, parent, count(*) AS child_rows, count(*) FILTER (WHERE c.k IS NULL) AS null_rows,
       count(*) FILTER (WHERE c.k IS NOT NULL AND p.k IS NULL) AS orphan_rows,
       count(DISTINCT c.k) FILTER (WHERE p.k IS NULL) AS orphan_keys
FROM c LEFT JOIN p USING (parent, k) GROUP BY child, parent
"""
