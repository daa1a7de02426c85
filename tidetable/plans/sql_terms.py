"""DuckDB CTEs and SQL fragments shared by the ``_SQL`` statements."""

from __future__ import annotations


def integer(path: str) -> str:
    """Build SQL that extracts a 64-bit JSON integer from ``doc``, or null for any other value."""
    return f"""CASE WHEN json_type(doc, '$.{path}') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(doc ->> '$.{path}' AS BIGINT) END"""


def csv_fields(line: str) -> str:
    """Build SQL that parses a CSV line into a list of fields, or null if it is malformed."""
    field_pattern = '"(?:[^"]|"")*"|[^",][^,]*|'
    return f"""CASE WHEN regexp_full_match({line} || ',', '(?:(?:{field_pattern}),)*') THEN list_transform(
        regexp_extract_all({line} || ',', '({field_pattern}),', 1),
        lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, ''))
        END"""


def precombined_batch(batch: str, version: int) -> str:
    """Build SQL that deduplicates a staff batch by ``id`` and tags its rows with ``version``."""
    return f"""(SELECT *, {version}::BIGINT AS version_no, false AS deleted FROM {batch}
        WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY age DESC NULLS LAST, seq DESC) = 1)"""


def staff_snapshot(*batches: str) -> str:
    """Build SQL for the staff table's live rows after committing ``batches`` in order."""
    union_sql = " UNION ALL BY NAME ".join(
        (
            f"(SELECT id, {version}::BIGINT AS version_no, true AS deleted FROM {batch})"
            if batch == "staff_deletes"
            else precombined_batch(batch, version)
        )
        for version, batch in enumerate(batches, start=1)
    )
    return f"""(SELECT * FROM ({union_sql})
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY version_no DESC) = 1 AND NOT deleted)"""


def version_as_of(day: str) -> str:
    """Build SQL for the member table's latest version on or before ``day`` (``yyyyMMdd``)."""
    return f"""(SELECT coalesce(max(version_no), -9223372036854775808) FROM member_commits
        WHERE commit_time[:8] <= '{day}')"""


def member_snapshot(version: str = "9223372036854775807") -> str:
    """Build SQL for the member table's live rows as of ``version``."""
    return f"""(SELECT * FROM {COMMITTED_LOG} WHERE version_no <= {version}
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY version_no DESC) = 1
        AND op <> 'delete')"""


def latest_changes(changes: str, key: str = "id") -> str:
    """Build SQL for the latest change per key, by event time and then sequence number."""
    return f"""(SELECT * FROM {changes}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY event_time DESC, seq DESC) = 1)"""


def person_snapshot(changes: str) -> str:
    """Build SQL for the person table's live rows after applying ``changes`` to the extract."""
    return f"""(
        SELECT id, name, gender, time_stamp, event_time AS changed_at FROM {latest_changes(changes)}
        WHERE operation <> 'delete'
        UNION ALL
        SELECT id, name, gender, time_stamp, NULL
        FROM person_source ANTI JOIN {changes} USING (id))"""


COMMITTED_LOG = """(SELECT member_log.*, commit_time
    FROM member_log JOIN member_commits USING (version_no))"""

# DuckDB decodes an invalid byte as "?", so escape literal question marks before decoding.
RECORDS_CTE = r"""records AS (
    SELECT seq, shard_id, partition_key, make_timestamp(epoch_us(arrival_ts)) AS arrival_ts, data,
        coalesce(try(decode(data)), replace(replace(
            decode(replace(data::VARCHAR, '?', '\x1F\x1F')::BLOB, 'replace'),
            '?', chr(65533)), chr(31) || chr(31), '?')) AS record
    FROM stream_records)"""

ENVELOPES_CTE = f"""{RECORDS_CTE},
objects AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(record AS JSON)) = 'OBJECT'
        THEN TRY_CAST(record AS JSON) END AS doc
    FROM records),
envelopes AS (
    SELECT *, doc IS NULL AS malformed, {integer("data.id")} AS id,
        doc ->> '$.data.name' AS name, doc ->> '$.data.gender' AS gender,
        doc ->> '$.data.time_stamp' AS time_stamp, doc ->> '$.data.city' AS city,
        {integer("data.person_id")} AS person_id,
        CASE WHEN json_type(doc, '$.data.salary') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(doc ->> '$.data.salary' AS DOUBLE) END AS salary,
        CASE WHEN json_type(doc, '$.data.succeeded') = 'BOOLEAN'
            THEN (doc ->> '$.data.succeeded') = 'true' END AS succeeded,
        doc ->> '$.metadata.timestamp' AS meta_timestamp,
        doc ->> '$.metadata.record-type' AS record_type,
        doc ->> '$.metadata.operation' AS operation,
        doc ->> '$.metadata.partition-key-type' AS partition_key_type,
        doc ->> '$.metadata.schema-name' AS schema_name,
        doc ->> '$.metadata.table-name' AS table_name,
        {integer("metadata.transaction-id")} AS transaction_id
    FROM objects),
complete AS (
    SELECT * FROM envelopes
    WHERE id IS NOT NULL AND name IS NOT NULL AND gender IS NOT NULL AND time_stamp IS NOT NULL),
upserted AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS applied_rows FROM complete
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY time_stamp DESC, seq DESC) = 1)"""

CHANGES = rf"""{ENVELOPES_CTE},
changes AS (
    SELECT * REPLACE (lower(operation) AS operation),
        TRY_CAST(rtrim(meta_timestamp, 'Z') AS TIMESTAMP) AS event_time,
        epoch_us(arrival_ts) - epoch_us(event_time) AS lag_us
    FROM envelopes
    WHERE regexp_full_match(
            meta_timestamp, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?Z')
        AND event_time >= TIMESTAMP '0001-01-01' AND id IS NOT NULL
        AND schema_name IS NOT NULL AND table_name IS NOT NULL
        AND lower(operation) IN ('load', 'insert', 'update', 'delete')),
person_changes AS (SELECT * FROM changes WHERE schema_name = 'public' AND table_name = 'person'),
timely AS (SELECT * FROM changes WHERE lag_us BETWEEN 0 AND 86400000000),
transacted AS (SELECT * FROM changes WHERE transaction_id IS NOT NULL)"""

CSV_FILES_CTE = f"""split_lines AS (
    SELECT *, split_part(file_path, '/', 1) AS folder, {csv_fields("line_text")} AS fields,
        line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header
    FROM csv_lines),
headers AS (SELECT file_path, folder, fields AS header FROM split_lines WHERE is_header),
good_lines AS (
    SELECT * FROM split_lines JOIN headers USING (file_path, folder)
    WHERE NOT is_header AND len(fields) = len(header))"""
