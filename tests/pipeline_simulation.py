"""A plain, sequential re-statement of the month-end runs in DuckDB, used as a brute-force
reference for the Spark pipeline: one SQL statement per step, tables replaced in place."""

from __future__ import annotations

import os

import duckdb

CUTOFFS = ("2025-08-01", "2025-09-01", "2025-10-01", "2025-11-01", "2025-12-01", "2026-01-01")
EXTRACTS = ("2025-07-31", "2025-08-31", "2025-09-30", "2025-10-31", "2025-11-30", "2025-12-31")
CLAIM_COLS = "claim_id, policy_id, claim_amount, claim_date, claim_status, last_updated, received_at, loss_cause, claim_notes"
POLICY_COLS = "policy_id, customer_id, policy_type, start_date, end_date, premium_amount"


def _enc(c: str) -> str:
    return f"CASE WHEN {c} IS NULL THEN 'N' ELSE length(CAST({c} AS VARCHAR)) || ':' || CAST({c} AS VARCHAR) END"


def safe_hash(columns: str) -> str:
    return "md5(" + " || ".join(_enc(c.strip()) for c in columns.split(",")) + ")"


RAW_POLICY_HASH = safe_hash(POLICY_COLS + ", created_at, updated_at")
SILVER_POLICY_HASH = safe_hash(POLICY_COLS)


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("claims", "policies", "failed_rows"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(folder, table + '.parquet')}')")
    return con


def merge(con, target: str, source: str, key: str, columns: str) -> bool:
    """SQL MERGE on ``key``; returns False (table unchanged) when it is ambiguous."""
    ambiguous = con.execute(
        f"SELECT count(*) FROM (SELECT s.{key} FROM {source} s WHERE s.{key} IN (SELECT {key} FROM {target}) "
        f"GROUP BY s.{key} HAVING count(*) > 1)"
    ).fetchone()[0]
    if ambiguous:
        return False
    con.execute(
        f"CREATE OR REPLACE TABLE {target} AS "
        f"SELECT {', '.join('s.' + c.strip() for c in columns.split(','))} FROM {target} t JOIN {source} s ON t.{key} = s.{key} "
        f"UNION ALL SELECT * FROM {target} t WHERE t.{key} IS NULL OR t.{key} NOT IN (SELECT {key} FROM {source} WHERE {key} IS NOT NULL) "
        f"UNION ALL SELECT * FROM {source} s WHERE s.{key} IS NULL OR s.{key} NOT IN (SELECT {key} FROM {target} WHERE {key} IS NOT NULL)"
    )
    return True


def upsert(con, target: str, source: str, best: str) -> None:
    """Replace every target row whose policy is in ``best``; insert source rows with a new or NULL key."""
    con.execute(
        f"CREATE OR REPLACE TABLE {target} AS "
        f"SELECT b.* FROM {target} t JOIN {best} b ON t.policy_id = b.policy_id "
        f"UNION ALL SELECT t.* FROM {target} t WHERE NOT EXISTS (SELECT 1 FROM {best} b WHERE b.policy_id = t.policy_id) "
        f"UNION ALL SELECT s.* FROM {source} s WHERE NOT EXISTS (SELECT 1 FROM {target} t WHERE t.policy_id = s.policy_id)"
    )


def replay(folder: str) -> duckdb.DuckDBPyConnection:
    """Run the six month-end runs; leaves raw_claims, raw_policies, sl_claims, sl_policies and
    policy_summary as tables of the returned connection."""
    con = connect(folder)
    con.execute(
        "CREATE TABLE qkeys AS SELECT TRY_CAST(json_extract_string(failure_data, '$.CLAIM_ID') AS BIGINT) AS claim_id "
        "FROM failed_rows WHERE lower(table_name) = 'core_db.ph_raw.raw_claims'"
    )
    for run, (cutoff, extract) in enumerate(zip(CUTOFFS, EXTRACTS), start=1):
        # raw claims: watermark landing, next batch, drop the batch below the newest
        if run == 1:
            con.execute(f"CREATE TABLE raw_claims AS SELECT 1::BIGINT AS batch_id, {CLAIM_COLS} FROM claims "
                        f"WHERE received_at < TIMESTAMP '{cutoff}'")
        else:
            con.execute(
                f"INSERT INTO raw_claims SELECT (SELECT coalesce(max(batch_id), 0) + 1 FROM raw_claims), {CLAIM_COLS} "
                f"FROM claims WHERE received_at < TIMESTAMP '{cutoff}' AND last_updated > "
                f"(SELECT coalesce(max(last_updated), TIMESTAMP '1900-01-01') FROM raw_claims)"
            )
        con.execute("DELETE FROM raw_claims WHERE batch_id = (SELECT max(batch_id) - 1 FROM raw_claims)")
        # raw policies: row hash over all eight columns, merge on policy_id
        con.execute(f"CREATE OR REPLACE TABLE src_p AS SELECT {POLICY_COLS}, created_at, updated_at, "
                    f"{RAW_POLICY_HASH} AS hash_val FROM policies WHERE extract_date = DATE '{extract}'")
        if run == 1:
            con.execute("CREATE TABLE raw_policies AS SELECT * FROM src_p")
        else:
            con.execute("CREATE OR REPLACE TABLE best AS SELECT * FROM src_p WHERE policy_id IS NOT NULL QUALIFY "
                        "row_number() OVER (PARTITION BY policy_id ORDER BY updated_at DESC, hash_val DESC) = 1")
            upsert(con, "raw_policies", "src_p", "best")
        # raw claims checks: every violating row's key is logged
        con.execute(
            "INSERT INTO qkeys SELECT claim_id FROM raw_claims WHERE claim_id IN "
            "(SELECT claim_id FROM raw_claims GROUP BY claim_id HAVING count(*) > 1) "
            "UNION ALL SELECT claim_id FROM raw_claims "
            "WHERE claim_status IS NULL OR claim_status NOT IN ('Approved', 'Pending', 'Rejected')"
        )
        # silver claims: new batches, minus NULL and quarantined keys, merged on claim_id
        bound = "0" if run == 1 else "(SELECT coalesce(max(batch_id), 0) FROM sl_claims)"
        con.execute(
            f"CREATE OR REPLACE TABLE src_c AS SELECT * FROM raw_claims WHERE batch_id > {bound} AND claim_id IS NOT NULL "
            f"AND claim_id NOT IN (SELECT claim_id FROM qkeys WHERE claim_id IS NOT NULL)"
        )
        if run == 1:
            con.execute("CREATE TABLE sl_claims AS SELECT * FROM src_c")
        else:
            merge(con, "sl_claims", "src_c", "claim_id", "batch_id, " + CLAIM_COLS)
        # silver policies: business hash, new or changed rows only, merged on policy_id
        con.execute(f"CREATE OR REPLACE TABLE src_sp AS SELECT {POLICY_COLS}, {SILVER_POLICY_HASH} AS hash_val FROM raw_policies")
        if run == 1:
            con.execute("CREATE TABLE sl_policies AS SELECT * FROM src_sp")
        else:
            con.execute("CREATE OR REPLACE TABLE chg AS SELECT * FROM src_sp s WHERE NOT EXISTS "
                        "(SELECT 1 FROM sl_policies t WHERE t.policy_id IS NOT DISTINCT FROM s.policy_id AND t.hash_val = s.hash_val)")
            con.execute("CREATE OR REPLACE TABLE best AS SELECT DISTINCT * FROM chg WHERE policy_id IN (SELECT policy_id FROM sl_policies)")
            if con.execute("SELECT count(*) = count(DISTINCT policy_id) FROM best").fetchone()[0]:
                upsert(con, "sl_policies", "chg", "best")
    con.execute(
        "CREATE TABLE policy_summary AS SELECT p.policy_id, p.customer_id, p.policy_type, p.start_date, p.end_date, "
        "p.premium_amount, c.claim_id, c.claim_date, c.claim_amount, c.claim_status "
        "FROM sl_policies p LEFT JOIN sl_claims c ON p.policy_id = c.policy_id"
    )
    return con
