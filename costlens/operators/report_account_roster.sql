-- report account roster (DuckDB; standard report parameters)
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
), docs AS (
    SELECT response_id, recommendation_type, generated_at, page,
           CASE WHEN json_valid(body) THEN json_extract(body, '$.SavingsPlansPurchaseRecommendation.SavingsPlansPurchaseRecommendationDetails') END AS arr
    FROM sp_recommendation_responses
), idx AS (
    SELECT *, unnest(range(0, CASE WHEN json_type(arr) = 'ARRAY' THEN CAST(json_array_length(arr) AS BIGINT) ELSE 0 END)) AS i FROM docs
), sp_details AS (
    SELECT response_id, recommendation_type, generated_at, page, CAST(i AS INTEGER) AS detail_index,
           json_extract_string(d, '$.AccountId') AS account_id,
           json_extract_string(d, '$.SavingsPlansDetails.InstanceFamily') AS instance_family,
           TRY_CAST(trim(json_extract_string(d, '$.HourlyCommitmentToPurchase')) AS DOUBLE) AS hourly_commitment,
           TRY_CAST(trim(json_extract_string(d, '$.EstimatedSavingsAmount')) AS DOUBLE) AS savings_amount,
           TRY_CAST(trim(json_extract_string(d, '$.EstimatedSavingsPercentage')) AS DOUBLE) AS savings_pct
    FROM (SELECT *, json_extract(arr, '$[' || i || ']') AS d FROM idx)
), cand AS (
    SELECT account_id, account_name, 0 AS src, account_ordinal AS k, NULL::TIMESTAMP AS g, NULL::INTEGER AS pg,
           NULL::BIGINT AS rid, NULL::INTEGER AS di, 'list' AS source FROM listed
    UNION ALL
    SELECT account_id, '', CASE recommendation_type WHEN 'COMPUTE_SP' THEN 1 ELSE 2 END, NULL, generated_at, page,
           response_id, detail_index, lower(recommendation_type)
    FROM sp_details WHERE account_id IS NOT NULL AND recommendation_type IN ('COMPUTE_SP', 'EC2_INSTANCE_SP')
), best AS (
    SELECT * FROM cand
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY src, k, g, pg, rid, di) = 1
), roster AS (
    SELECT row_number() OVER (ORDER BY src, k, g, pg, rid, di, account_id) AS position, account_id, account_name, source
    FROM best
)
SELECT * FROM roster
