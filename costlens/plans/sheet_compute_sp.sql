-- sheet compute sp (DuckDB; standard report parameters)
WITH deliveries AS (
    SELECT bill_payer_account_id AS p, bill_billing_period_start_date AS d, assembly_id AS a,
           max(delivered_at) AS t
    FROM billing_lines GROUP BY ALL
), newest AS (
    SELECT p, d, a FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY p, d ORDER BY t DESC, a DESC) = 1
), cur AS (
    SELECT DISTINCT b.* FROM billing_lines b
    JOIN newest n ON b.bill_payer_account_id = n.p AND b.bill_billing_period_start_date = n.d
                 AND b.assembly_id = n.a
), cleaned AS (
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
), daily AS (
    SELECT line_item_usage_account_id AS account_id, product_servicecode AS service,
           CAST(line_item_usage_end_date AS DATE) AS day,
           sum(CASE WHEN line_item_line_item_type = 'SavingsPlanCoveredUsage' THEN pricing_public_on_demand_cost END) AS covered,
           sum(pricing_public_on_demand_cost) AS total
    FROM cur
    WHERE line_item_line_item_type IN ('SavingsPlanCoveredUsage', 'Usage')
      AND line_item_usage_account_id IS NOT NULL
      AND ((product_servicecode = 'AmazonEC2' AND line_item_usage_type LIKE '%Box%' AND line_item_usage_type NOT LIKE '%Spot%')
        OR (product_servicecode = 'AmazonECS' AND line_item_usage_type LIKE '%Fargate%' AND line_item_usage_type NOT LIKE '%Spot%')
        OR product_servicecode = 'AWSLambda')
      AND line_item_usage_end_date >= TIMESTAMP '2024-04-26 00:00:00'
    GROUP BY ALL
), clamped AS (
    SELECT *, CASE WHEN covered > 0 THEN covered ELSE 0.0 END AS c FROM daily
), rolled AS (
    SELECT account_id, sum(c) AS cov, sum(total - c) AS od FROM clamped
    WHERE account_id IN (SELECT account_id FROM listed) GROUP BY account_id
), cov AS (
SELECT DATE '2024-06-25' AS as_of, DATE '2024-04-26' AS window_start, account_id,
       CAST(round(cov) AS BIGINT) AS covered_spend, CAST(round(od) AS BIGINT) AS od_spend,
       CASE WHEN cov = 0 THEN 0 WHEN od = 0 THEN 100 WHEN cov + od = 0 THEN NULL
            ELSE CAST(round(100.0 * cov / (cov + od)) AS BIGINT) END AS coverage_pct
FROM rolled), latest AS (
    SELECT account_id, period_start AS day,
           CASE WHEN json_valid(body) THEN TRY_CAST(trim(json_extract_string(body, '$.SavingsPlansUtilizationsByTime[0].Utilization.TotalCommitment')) AS DOUBLE) END AS total
    FROM sp_utilization_responses
    QUALIFY row_number() OVER (PARTITION BY account_id, period_start ORDER BY requested_at DESC, response_id DESC) = 1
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
    FROM sp_details WHERE account_id IS NOT NULL AND recommendation_type IN ('COMPUTE_SP')
), best AS (
    SELECT * FROM cand
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY src, k, g, pg, rid, di) = 1
), roster AS (
    SELECT row_number() OVER (ORDER BY src, k, g, pg, rid, di, account_id) AS position, account_id, account_name, source
    FROM best
), last_compute AS (
    SELECT account_id, arg_max(hourly_commitment, (generated_at, page, response_id, detail_index)) AS rhc,
           arg_max(savings_amount, (generated_at, page, response_id, detail_index)) AS sa,
           arg_max(savings_pct, (generated_at, page, response_id, detail_index)) AS sp
    FROM sp_details WHERE recommendation_type = 'COMPUTE_SP' AND account_id IS NOT NULL GROUP BY account_id
)
SELECT r.position, r.account_id, r.account_name,
       CASE WHEN r.source = 'list' THEN floor(u.total / 24 * 100 + 0.5) / 100 END AS hourly_commitment,
       c.covered_spend, c.od_spend, c.coverage_pct, lc.rhc AS recommended_hourly_commitment,
       lc.sa AS savings_amount, lc.sp AS savings_pct
FROM roster r
LEFT JOIN latest u ON u.account_id = r.account_id AND u.day = DATE '2024-06-01'
LEFT JOIN cov c ON c.account_id = r.account_id
LEFT JOIN last_compute lc ON lc.account_id = r.account_id
