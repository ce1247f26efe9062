"""Reports over the city and country tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import relational as rel
from tidepool.session import read_table

CITY_COLUMNS = ["ID", "Name", "CountryCode", "District", "Population"]


def _city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "city")


def cities_on_continent(spark: SparkSession, tables_dir: str, continent: str = "Africa") -> DataFrame:
    """Cities whose country code (exact, case-sensitive) belongs to a country on the continent."""
    country = read_table(spark, tables_dir, "country")
    return rel.join_filter(_city(spark, tables_dir), country, "CountryCode", "Code",
                           F.col("Continent") == continent).select(*CITY_COLUMNS)


CITIES_ON_CONTINENT_SQL = """
SELECT c.ID, c.Name, c.CountryCode, c.District, c.Population
FROM city c JOIN country k ON c.CountryCode = k.Code
WHERE k.Continent = 'Africa'
"""


def continent_avg_city_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Floor of the mean city population per continent, over cities with a matching country."""
    country = read_table(spark, tables_dir, "country")
    return rel.join_floor_avg(_city(spark, tables_dir), country, "CountryCode", "Code", "Continent", "Population")


CONTINENT_AVG_CITY_POPULATION_SQL = """
SELECT k.Continent, CAST(floor(avg(c.Population)) AS BIGINT) AS avg_population
FROM city c JOIN country k ON c.CountryCode = k.Code
GROUP BY k.Continent
"""


def cities_with_country_code(spark: SparkSession, tables_dir: str, code: str = "CZK", city_id: int = 1) -> DataFrame:
    """Cities with the exact country code, plus the city with the given id, each once."""
    city = _city(spark, tables_dir)
    return rel.lookup_rows(city.select(*CITY_COLUMNS), {
        "code": F.col("CountryCode") == code,
        "id": F.col("ID") == city_id,
    })


CITIES_WITH_COUNTRY_CODE_SQL = """
SELECT ID, Name, CountryCode, District, Population,
       CASE WHEN CountryCode = 'CZK' AND ID = 1 THEN 'both' WHEN CountryCode = 'CZK' THEN 'code' ELSE 'id' END
       AS matched_by
FROM city WHERE CountryCode = 'CZK' OR ID = 1
"""


def even_id_city_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct names (null included) among cities with an even id."""
    return rel.distinct_by_modulo(_city(spark, tables_dir), "ID", "Name", 2, 0)


EVEN_ID_CITY_NAMES_SQL = "SELECT DISTINCT Name FROM city WHERE ID % 2 = 0"


def vowel_edge_city_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct city names starting and ending with an ASCII vowel of either case."""
    return rel.filter_edge_letters(_city(spark, tables_dir), "Name")


VOWEL_EDGE_CITY_NAMES_SQL = """
SELECT DISTINCT Name FROM city
WHERE Name IS NOT NULL
  AND substring(Name, 1, 1) IN ('a','e','i','o','u','A','E','I','O','U')
  AND substring(Name, length(Name), 1) IN ('a','e','i','o','u','A','E','I','O','U')
"""


def city_name_duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null names minus distinct non-null names."""
    return rel.duplicate_count(_city(spark, tables_dir), "Name")


CITY_NAME_DUPLICATE_COUNT_SQL = "SELECT CAST(count(Name) - count(DISTINCT Name) AS BIGINT) AS duplicates FROM city"


def city_population_floor_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Floor of the exact mean city population."""
    return rel.floor_avg(_city(spark, tables_dir), "Population")


CITY_POPULATION_FLOOR_AVG_SQL = "SELECT CAST(floor(avg(Population)) AS BIGINT) AS avg_population FROM city"


def city_population_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest minus smallest city population."""
    return rel.value_range(_city(spark, tables_dir), "Population")


CITY_POPULATION_RANGE_SQL = "SELECT max(Population) - min(Population) AS population_range FROM city"


def city_name_length_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shortest and longest city name with lengths; ties to the first in code-point order."""
    return rel.length_extremes(_city(spark, tables_dir), "Name")


CITY_NAME_LENGTH_EXTREMES_SQL = """
(SELECT 'shortest' AS which, Name, CAST(length(Name) AS INTEGER) AS name_length
 FROM city WHERE Name IS NOT NULL ORDER BY length(Name), Name LIMIT 1)
UNION ALL
(SELECT 'longest' AS which, Name, CAST(length(Name) AS INTEGER) AS name_length
 FROM city WHERE Name IS NOT NULL ORDER BY length(Name) DESC, Name LIMIT 1)
"""
