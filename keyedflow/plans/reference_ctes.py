"""Reference SQL (DuckDB) for the decoded banking records.

These common table expressions state, independently of the Spark code, what
decoding means: the same ok / tombstone / reject rules written with DuckDB's
JSON functions.  Query modules build their reference SQL on top of them and
the tests compare each Spark query with its SQL over the same tables.
"""

from __future__ import annotations

# ISO-8601 UTC instant with a 'Z' suffix and an optional fraction.
ISO_INSTANT_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z$"


def _text_ok(path: str) -> str:
    return f"coalesce(json_type(j, '{path}'), 'NULL') IN ('VARCHAR', 'NULL')"


def _int_ok(path: str, sql_type: str) -> str:
    return (
        f"(coalesce(json_type(j, '{path}'), 'NULL') = 'NULL' OR (json_type(j, '{path}') IN ('BIGINT', 'UBIGINT') "
        f"AND try_cast(json_extract_string(j, '{path}') AS {sql_type}) IS NOT NULL))"
    )


def _number_ok(path: str) -> str:
    return (
        f"coalesce(json_type(j, '{path}'), 'NULL') IN "
        "('BIGINT', 'UBIGINT', 'HUGEINT', 'UHUGEINT', 'DOUBLE', 'NULL')"
    )


def _instant_ok(path: str) -> str:
    return (
        f"(coalesce(json_type(j, '{path}'), 'NULL') = 'NULL' OR (json_type(j, '{path}') = 'VARCHAR' "
        f"AND regexp_matches(json_extract_string(j, '{path}'), '{ISO_INSTANT_REGEX}') "
        f"AND try_cast(json_extract_string(j, '{path}') AS TIMESTAMPTZ) IS NOT NULL))"
    )


def _account_fields_ok(prefix: str) -> str:
    return " AND ".join(
        [
            _text_ok(f"{prefix}.customerId"),
            _int_ok(f"{prefix}.accountNumber", "BIGINT"),
            _number_ok(f"{prefix}.lastBankBalance"),
            _instant_ok(f"{prefix}.accountCreationTime"),
            _instant_ok(f"{prefix}.accountLastUsed"),
        ]
    )


def _account_values(prefix: str) -> str:
    return f"""
         CASE WHEN status = 'ok' THEN try_cast(json_extract_string(j, '{prefix}.accountNumber') AS BIGINT) END AS accountNumber,
         CASE WHEN status = 'ok' THEN try_cast(json_extract_string(j, '{prefix}.lastBankBalance') AS DOUBLE) END AS lastBankBalance,
         CASE WHEN status = 'ok' THEN try_cast(json_extract_string(j, '{prefix}.accountCreationTime') AS TIMESTAMPTZ) END AS accountCreationTime,
         CASE WHEN status = 'ok' THEN try_cast(json_extract_string(j, '{prefix}.accountLastUsed') AS TIMESTAMPTZ) END AS accountLastUsed"""


def _distinct_log(table: str) -> str:
    return (
        f'SELECT DISTINCT key, value, "partition", "offset", ts, '
        f"CASE WHEN json_valid(value) THEN value END AS j FROM {table}"
    )


def decoded_customers_cte(table: str = "customer_input", name: str = "decoded_customers") -> str:
    """CTE ``name``: every distinct record of a customer log, with status and
    the typed Customer columns (null unless ok)."""
    customer_ok = " AND ".join(
        [
            _text_ok("$.customerId"),
            _text_ok("$.name"),
            _int_ok("$.age", "INTEGER"),
            "(coalesce(json_type(j, '$.accountDetails'), 'NULL') = 'NULL' OR "
            f"(json_type(j, '$.accountDetails') = 'OBJECT' AND {_account_fields_ok('$.accountDetails')}))",
        ]
    )
    return f"""{name} AS (
  SELECT key, value, "partition", "offset", ts, status,
         CASE WHEN status = 'ok' THEN json_extract_string(j, '$.customerId') END AS customerId,
         CASE WHEN status = 'ok' THEN json_extract_string(j, '$.name') END AS name,
         CASE WHEN status = 'ok' THEN try_cast(json_extract_string(j, '$.age') AS INTEGER) END AS age,{_account_values('$.accountDetails')}
  FROM (
    SELECT *,
      CASE WHEN value IS NULL OR json_type(j) = 'NULL' THEN 'tombstone'
           WHEN json_type(j) = 'OBJECT' AND {customer_ok} THEN 'ok'
           ELSE 'reject' END AS status
    FROM ({_distinct_log(table)}) AS recs
  ) AS checked
)"""


def decoded_accounts_cte(table: str = "account_details_input", name: str = "decoded_accounts") -> str:
    """CTE ``name``: every distinct record of the account log, with status
    and the typed AccountDetails columns (null unless ok)."""
    return f"""{name} AS (
  SELECT key, value, "partition", "offset", ts, status,
         CASE WHEN status = 'ok' THEN json_extract_string(j, '$.customerId') END AS customerId,{_account_values('$')}
  FROM (
    SELECT *,
      CASE WHEN value IS NULL OR json_type(j) = 'NULL' THEN 'tombstone'
           WHEN json_type(j) = 'OBJECT' AND {_account_fields_ok('$')} THEN 'ok'
           ELSE 'reject' END AS status
    FROM ({_distinct_log(table)}) AS recs
  ) AS checked
)"""


DECODED_CUSTOMERS_CTE = decoded_customers_cte()
DECODED_ACCOUNTS_CTE = decoded_accounts_cte()

# Customer records with a key and an ok payload.
OK_CUSTOMERS_CTE = f"""{DECODED_CUSTOMERS_CTE},
ok_customers AS (SELECT * FROM decoded_customers WHERE key IS NOT NULL AND status = 'ok')"""

# Eligible customers: age at least 25 and key not starting with lower-case u.
ELIGIBLE_CUSTOMERS_CTE = f"""{OK_CUSTOMERS_CTE},
eligible AS (SELECT * FROM ok_customers WHERE age >= 25 AND NOT starts_with(key, 'u'))"""

# Eligible customers fanned out under their lower- and upper-cased keys.
FANNED_CUSTOMERS_CTE = f"""{ELIGIBLE_CUSTOMERS_CTE},
fanned AS (
  SELECT 0 AS variant, lower(key) AS fkey, * FROM eligible
  UNION ALL
  SELECT 1 AS variant, upper(key) AS fkey, * FROM eligible
)"""
