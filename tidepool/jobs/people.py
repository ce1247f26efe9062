"""Reports over customers, documents and events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.columns import age_label, json_long_field, row_fingerprint
from tidepool.operators import text
from tidepool.operators.sequences import apply_removals as removals
from tidepool.session import read_table, spread

CUSTOMER_COLUMNS = ["CustomerID", "FirstName", "LastName", "Email", "Phone", "City", "Country", "Age"]


def customer_age_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's age labelled 'Weird' or 'Not Weird' by parity and range."""
    customers = read_table(spark, tables_dir, "customers")
    return customers.select("CustomerID", "Age", age_label("Age").alias("label"))


CUSTOMER_AGE_LABELS_SQL = """
SELECT CustomerID, Age,
       CASE WHEN Age % 2 <> 0 THEN 'Weird' WHEN Age BETWEEN 2 AND 5 THEN 'Not Weird'
            WHEN Age BETWEEN 6 AND 20 THEN 'Weird' WHEN Age > 20 THEN 'Not Weird' END AS label
FROM customers
"""


def customer_row_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An order-sensitive SHA-256 fingerprint of each customer row."""
    customers = read_table(spark, tables_dir, "customers")
    return customers.select("CustomerID", row_fingerprint(CUSTOMER_COLUMNS).alias("fingerprint"))


def customer_contact_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: normalized email, whether it is well formed, how many customers share it,
    and the phone's digits, extension and format mask.

    Sharing counts come from an aggregation joined back on the normalized email
    rather than a window, so an address shared by a large share of customers
    is counted map-side and never gathered into one task.
    """
    customers = read_table(spark, tables_dir, "customers").select("CustomerID", "Email", "Phone")
    email = F.lower(F.trim(F.col("Email")))
    main = F.regexp_extract(F.col("Phone"), r"^([^xX]*)", 1)
    tagged = customers.select(
        "CustomerID",
        email.alias("email_norm"),
        email.rlike(r"^[^@\s]+@[^@\s]+\.[^@\s]+$").alias("email_valid"),
        F.when(F.col("Phone").isNotNull(), F.regexp_replace(main, r"[^0-9]", "")).alias("phone_digits"),
        F.when(F.col("Phone").isNotNull(), F.regexp_extract(F.col("Phone"), r"[xX]\s*([0-9]+)", 1)).alias("phone_extension"),
        F.regexp_replace(F.col("Phone"), r"[0-9]", "9").alias("phone_format"),
    )
    shared = tagged.where(F.col("email_norm").isNotNull()).groupBy("email_norm").agg(
        F.count(F.lit(1)).alias("customers_sharing_email")
    )
    return tagged.join(shared, "email_norm", "left").select(
        "CustomerID", "email_norm", "email_valid", F.col("customers_sharing_email").cast("bigint"),
        "phone_digits", "phone_extension", "phone_format",
    )


CUSTOMER_CONTACT_QUALITY_SQL = r"""
WITH t AS (
  SELECT CustomerID, lower(trim(Email)) AS email_norm, Phone FROM customers),
s AS (SELECT email_norm, count(*) AS n FROM t WHERE email_norm IS NOT NULL GROUP BY email_norm)
SELECT t.CustomerID, t.email_norm, regexp_full_match(t.email_norm, '[^@\s]+@[^@\s]+\.[^@\s]+') AS email_valid,
       CAST(s.n AS BIGINT) AS customers_sharing_email,
       regexp_replace(regexp_extract(t.Phone, '^([^xX]*)', 1), '[^0-9]', '', 'g') AS phone_digits,
       regexp_extract(t.Phone, '[xX]\s*([0-9]+)', 1) AS phone_extension,
       regexp_replace(t.Phone, '[0-9]', '9', 'g') AS phone_format
FROM t LEFT JOIN s ON t.email_norm = s.email_norm
"""


def term_first_seen_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact word counts over all documents with each word's first (document, position)."""
    return text.term_first_seen_counts(spread(read_table(spark, tables_dir, "documents").select("doc_id", "text")))


TERM_FIRST_SEEN_COUNTS_SQL = r"""
WITH s AS (
  SELECT doc_id, list_filter(regexp_split_to_array(text, '[ \t\n\r\f\v]+'), lambda x: x <> '') AS ws
  FROM documents WHERE text IS NOT NULL),
w AS (SELECT doc_id, unnest(ws) AS word, unnest(generate_series(1, len(ws))) AS pos FROM s)
SELECT word, CAST(count(*) AS BIGINT) AS count, min({'d': doc_id, 'p': pos}).d AS first_doc_id,
       CAST(min({'d': doc_id, 'p': pos}).p AS INTEGER) AS first_position
FROM w GROUP BY word
"""


def wrap_documents(spark: SparkSession, tables_dir: str, width: int = 80) -> DataFrame:
    """Each document wrapped greedily at word boundaries into lines of at most 80 characters."""
    return text.wrap_documents(spread(read_table(spark, tables_dir, "documents").select("doc_id", "text")), width=width)


def apply_removals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: first-seen set of k values from non-error events, minus error-event k values,
    minus the oldest remaining member, summed."""
    events = spread(read_table(spark, tables_dir, "events").select("user_id", "event_id", "ts", "event_type", "props"))
    return removals(
        events, "user_id", ["event_id", "ts"],
        member=json_long_field("props", "k"),
        is_removal=F.coalesce(F.col("event_type") == "error", F.lit(False)),
    )


APPLY_REMOVALS_SQL = """
WITH e AS (
  SELECT user_id, event_id, ts, coalesce(event_type = 'error', false) AS rm,
         CASE WHEN json_type(props, '$.k') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(props, '$.k') AS BIGINT)
         END AS k
  FROM events WHERE user_id IS NOT NULL),
users AS (SELECT DISTINCT user_id FROM e),
m AS (
  SELECT user_id, k, min(CASE WHEN NOT rm THEN {'e': event_id, 't': ts} END) AS age, bool_or(rm) AS removed
  FROM e WHERE k IS NOT NULL GROUP BY user_id, k),
kept AS (SELECT * FROM m WHERE age IS NOT NULL AND NOT removed),
s AS (SELECT user_id, sum(k) - arg_min(k, {'a': age, 'k': k}) AS s FROM kept GROUP BY user_id)
SELECT u.user_id, CAST(coalesce(s.s, 0) AS BIGINT) AS member_sum FROM users u LEFT JOIN s ON u.user_id = s.user_id
"""


def source_status_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per normalized status (trimmed, lower case): how many raw spellings map to it and how many records carry it.

    A null status is its own group.
    """
    records = read_table(spark, tables_dir, "source_records").select("status")
    norm = F.lower(F.trim(F.col("status")))
    return records.groupBy(norm.alias("status_norm")).agg(
        F.count_distinct("status").alias("variants"), F.count(F.lit(1)).alias("records")
    )


SOURCE_STATUS_VARIANTS_SQL = """
SELECT lower(trim(status)) AS status_norm, CAST(count(DISTINCT status) AS BIGINT) AS variants,
       CAST(count(*) AS BIGINT) AS records
FROM source_records GROUP BY 1
"""
