-- sp hourly commitment (DuckDB; standard report parameters)
WITH x AS (SELECT 1), cleaned AS (
    SELECT line_no, regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\s+$', '') AS clean
    FROM account_list_lines
), split1 AS (
    SELECT line_no, clean, regexp_extract(clean, '^("(?:[^"]|"")*"|[^,]*)', 1) AS raw1
    FROM cleaned WHERE clean <> ''
), split2 AS (
    SELECT line_no, raw1,
           CASE WHEN length(clean) > length(raw1)
                THEN regexp_extract(substr(clean, length(raw1) + 2), '^("(?:[^"]|"")*"|[^,]*)', 1) END AS raw2
    FROM split1
), fields AS (
    SELECT line_no,
           CASE WHEN raw1 LIKE '"%' THEN replace(substr(raw1, 2, length(raw1) - 2), '""', '"') ELSE raw1 END AS account_id,
           coalesce(CASE WHEN raw2 LIKE '"%' THEN replace(substr(raw2, 2, length(raw2) - 2), '""', '"') ELSE raw2 END, '') AS account_name
    FROM split2
), listed AS (
    SELECT account_id, arg_max(account_name, line_no) AS account_name,
           row_number() OVER (ORDER BY min(line_no)) AS account_ordinal
    FROM fields GROUP BY account_id
), latest AS (
    SELECT account_id, period_start AS day,
           CASE WHEN json_valid(body) THEN TRY_CAST(trim(json_extract_string(body, '$.SavingsPlansUtilizationsByTime[0].Utilization.TotalCommitment')) AS DOUBLE) END AS total
    FROM sp_utilization_responses
    QUALIFY row_number() OVER (PARTITION BY account_id, period_start ORDER BY requested_at DESC, response_id DESC) = 1
)
SELECT l.account_id, DATE '2024-06-01' AS day, floor(u.total / 24 * 100 + 0.5) / 100 AS hourly_commitment
FROM listed l LEFT JOIN latest u ON u.account_id = l.account_id AND u.day = DATE '2024-06-01'
