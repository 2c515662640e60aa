-- unlisted recommendation accounts (DuckDB; standard report parameters)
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
), rdocs AS (
    SELECT response_id, service, page, generated_at AS response_generated_at,
           CASE WHEN json_valid(body) THEN json_extract_string(body, '$.Metadata.GenerationTimestamp') END AS gen_text,
           CASE WHEN json_valid(body) THEN json_extract(body, '$.Recommendations[0].RecommendationDetails') END AS arr
    FROM ri_recommendation_responses
), ridx AS (
    SELECT *, unnest(range(0, CASE WHEN json_type(arr) = 'ARRAY' THEN CAST(json_array_length(arr) AS BIGINT) ELSE 0 END)) AS i FROM rdocs
), ri_details AS (
    SELECT response_id, service, page, CAST(i AS INTEGER) AS detail_index, gen_text AS generated_at,
           json_extract_string(d, '$.AccountId') AS account_id,
           coalesce(json_extract_string(d, '$.InstanceDetails.ElastiCacheInstanceDetails.NodeType'), json_extract_string(d, '$.InstanceDetails.RDSInstanceDetails.InstanceType')) AS instance_type,
           coalesce(json_extract_string(d, '$.InstanceDetails.ElastiCacheInstanceDetails.ProductDescription'), json_extract_string(d, '$.InstanceDetails.RDSInstanceDetails.DatabaseEngine')) AS engine,
           TRY_CAST(trim(json_extract_string(d, '$.AverageUtilization')) AS DOUBLE) AS average_utilization,
           TRY_CAST(trim(json_extract_string(d, '$.RecommendedNumberOfInstancesToPurchase')) AS DOUBLE) AS quantity,
           TRY_CAST(trim(json_extract_string(d, '$.RecommendedNormalizedUnitsToPurchase')) AS DOUBLE) AS normalized_units,
           TRY_CAST(trim(json_extract_string(d, '$.EstimatedMonthlySavingsAmount')) AS DOUBLE) AS monthly_savings,
           TRY_CAST(trim(json_extract_string(d, '$.EstimatedBreakEvenInMonths')) AS DOUBLE) AS break_even_months, response_generated_at
    FROM (SELECT *, json_extract(arr, '$[' || i || ']') AS d FROM ridx)
)
SELECT service, account_id, count(*) AS detail_rows
FROM ri_details WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM listed)
GROUP BY ALL
