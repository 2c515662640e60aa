-- commitment report: rows written per report table (DuckDB; standard report parameters)
SELECT 'compute-sp-recommendation' AS sheet, count(*) AS row_count FROM (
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
)
UNION ALL
SELECT 'ec2_sp_recommendation' AS sheet, count(*) AS row_count FROM (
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
), fam AS (
    SELECT account_id, instance_family,
           arg_max(hourly_commitment, (generated_at, page, response_id, detail_index)) AS rhc,
           arg_max(savings_amount, (generated_at, page, response_id, detail_index)) AS sa,
           arg_max(savings_pct, (generated_at, page, response_id, detail_index)) AS sp,
           min((generated_at, page, response_id, detail_index)) AS first_seen
    FROM sp_details
    WHERE recommendation_type = 'EC2_INSTANCE_SP' AND account_id IS NOT NULL AND instance_family IS NOT NULL
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY r.position, f.first_seen, f.instance_family) AS position, f.account_id, r.account_name,
       f.instance_family, f.rhc AS recommended_hourly_commitment, f.sa AS savings_amount, f.sp AS savings_pct
FROM fam f JOIN roster r ON r.account_id = f.account_id
)
UNION ALL
SELECT 'elasticache-ri-recommendation' AS sheet, count(*) AS row_count FROM (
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
SELECT row_number() OVER (ORDER BY r.response_generated_at, r.page, r.response_id, r.detail_index) AS position,
       r.generated_at, r.account_id, l.account_name, r.average_utilization, r.instance_type AS node_type, r.quantity, r.normalized_units,
       r.engine AS product_description, r.monthly_savings, r.break_even_months
FROM ri_details r JOIN listed l ON l.account_id = r.account_id
WHERE r.service = 'AmazonElastiCache'
)
UNION ALL
SELECT 'rds-ri-recommendation' AS sheet, count(*) AS row_count FROM (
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
SELECT row_number() OVER (ORDER BY r.response_generated_at, r.page, r.response_id, r.detail_index) AS position,
       r.generated_at, r.account_id, l.account_name, r.average_utilization, r.engine, r.quantity, r.normalized_units,
       r.instance_type, r.monthly_savings, r.break_even_months
FROM ri_details r JOIN listed l ON l.account_id = r.account_id
WHERE r.service = 'AmazonRDS'
)
UNION ALL
SELECT 'ri-ec-coverage' AS sheet, count(*) AS row_count FROM (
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
), svc AS (
    SELECT * FROM (VALUES ('AmazonElastiCache'), ('RDS')) v(pattern)
), matched AS (
    SELECT s.pattern AS service, c.* FROM cur c JOIN svc s ON contains(c.line_item_product_code, s.pattern)
    WHERE c.line_item_usage_account_id IN (SELECT account_id FROM listed)
      AND c.line_item_usage_end_date BETWEEN TIMESTAMP '2024-04-26 00:00:00' AND TIMESTAMP '2024-06-25 00:00:00'
      AND (contains(c.line_item_line_item_description, 'reserved instance applied')
           OR contains(c.line_item_line_item_description, 'instance hour (or partial hour)')
           OR contains(c.line_item_line_item_description, 'running'))
), rolled AS (
    SELECT service, product_region AS region, line_item_usage_account_id AS account_id,
           sum(CASE WHEN contains(line_item_line_item_description, 'reserved instance applied') THEN line_item_usage_amount ELSE 0.0 END) AS cov,
           sum(CASE WHEN contains(line_item_line_item_description, 'instance hour (or partial hour)')
                      OR contains(line_item_line_item_description, 'running') THEN line_item_usage_amount ELSE 0.0 END) AS od,
           sum(line_item_unblended_cost) AS cost
    FROM matched GROUP BY ALL
), ri_cov AS (
SELECT service, region, account_id, cov AS covered_hours, od AS od_hours,
       CASE WHEN cov = 0 THEN 0 WHEN od = 0 THEN 100 WHEN cov + od = 0 THEN NULL
            ELSE CAST(round(100.0 * cov / (cov + od)) AS BIGINT) END AS coverage_pct, CAST(round(cost) AS BIGINT) AS od_cost
FROM rolled), best AS (
    SELECT * FROM ri_cov WHERE service = 'AmazonElastiCache'
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY od_hours DESC NULLS LAST, region) = 1
)
SELECT l.account_ordinal AS position, l.account_id, l.account_name, b.region, b.covered_hours, b.od_hours,
       b.coverage_pct, b.od_cost
FROM listed l LEFT JOIN best b ON b.account_id = l.account_id
)
UNION ALL
SELECT 'ri-rds-coverage' AS sheet, count(*) AS row_count FROM (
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
), svc AS (
    SELECT * FROM (VALUES ('AmazonElastiCache'), ('RDS')) v(pattern)
), matched AS (
    SELECT s.pattern AS service, c.* FROM cur c JOIN svc s ON contains(c.line_item_product_code, s.pattern)
    WHERE c.line_item_usage_account_id IN (SELECT account_id FROM listed)
      AND c.line_item_usage_end_date BETWEEN TIMESTAMP '2024-04-26 00:00:00' AND TIMESTAMP '2024-06-25 00:00:00'
      AND (contains(c.line_item_line_item_description, 'reserved instance applied')
           OR contains(c.line_item_line_item_description, 'instance hour (or partial hour)')
           OR contains(c.line_item_line_item_description, 'running'))
), rolled AS (
    SELECT service, product_region AS region, line_item_usage_account_id AS account_id,
           sum(CASE WHEN contains(line_item_line_item_description, 'reserved instance applied') THEN line_item_usage_amount ELSE 0.0 END) AS cov,
           sum(CASE WHEN contains(line_item_line_item_description, 'instance hour (or partial hour)')
                      OR contains(line_item_line_item_description, 'running') THEN line_item_usage_amount ELSE 0.0 END) AS od,
           sum(line_item_unblended_cost) AS cost
    FROM matched GROUP BY ALL
), ri_cov AS (
SELECT service, region, account_id, cov AS covered_hours, od AS od_hours,
       CASE WHEN cov = 0 THEN 0 WHEN od = 0 THEN 100 WHEN cov + od = 0 THEN NULL
            ELSE CAST(round(100.0 * cov / (cov + od)) AS BIGINT) END AS coverage_pct, CAST(round(cost) AS BIGINT) AS od_cost
FROM rolled), best AS (
    SELECT * FROM ri_cov WHERE service = 'RDS'
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY od_hours DESC NULLS LAST, region) = 1
)
SELECT l.account_ordinal AS position, l.account_id, l.account_name, b.region, b.covered_hours, b.od_hours,
       b.coverage_pct, b.od_cost
FROM listed l LEFT JOIN best b ON b.account_id = l.account_id
)
UNION ALL
SELECT 'sp-purchased' AS sheet, count(*) AS row_count FROM (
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
), keyed AS (
    SELECT *, CASE WHEN (savings_plan_savings_plan_a_r_n IS NOT NULL AND savings_plan_savings_plan_a_r_n <> '') THEN savings_plan_savings_plan_a_r_n WHEN (reservation_reservation_a_r_n IS NOT NULL AND reservation_reservation_a_r_n <> '') THEN reservation_reservation_a_r_n ELSE '' END AS arn
    FROM cur WHERE bill_billing_period_start_date >= TIMESTAMP '2023-10-01 00:00:00'
      AND line_item_usage_account_id IN (SELECT account_id FROM listed)
), fees AS (
    SELECT DISTINCT arn, bill_billing_period_start_date AS billing_period, bill_payer_account_id AS payer_id,
           line_item_usage_account_id AS account_id,
           CASE WHEN (savings_plan_savings_plan_a_r_n IS NOT NULL AND savings_plan_savings_plan_a_r_n <> '') THEN CAST(CASE WHEN savings_plan_end_time IS NOT NULL AND trim(savings_plan_end_time) <> '' THEN TRY_CAST(savings_plan_end_time AS TIMESTAMPTZ) END AS TIMESTAMP)
                WHEN (reservation_reservation_a_r_n IS NOT NULL AND reservation_reservation_a_r_n <> '') THEN CAST(CASE WHEN reservation_end_time IS NOT NULL AND trim(reservation_end_time) <> '' THEN TRY_CAST(reservation_end_time AS TIMESTAMPTZ) END AS TIMESTAMP) END AS end_time,
           CASE WHEN (savings_plan_savings_plan_a_r_n IS NOT NULL AND savings_plan_savings_plan_a_r_n <> '') THEN 'SavingsPlan' WHEN (reservation_reservation_a_r_n IS NOT NULL AND reservation_reservation_a_r_n <> '') THEN 'Reserved'
                WHEN line_item_usage_type LIKE '%Spot%' THEN 'Spot' ELSE 'OnDemand' END AS purchase_option,
           CASE WHEN line_item_product_code = 'AWSElementalMediaLive' THEN string_split(line_item_line_item_description, 'reserved')[2] 
                WHEN (savings_plan_savings_plan_a_r_n IS NOT NULL AND savings_plan_savings_plan_a_r_n <> '') THEN product_instance_type
                ELSE string_split(line_item_line_item_description, ',')[2] END AS instance_type,
           CASE WHEN bill_billing_entity = 'AWS Marketplace' AND line_item_line_item_type NOT LIKE '%Discount%' THEN product_product_name
                WHEN product_servicecode = '' THEN line_item_product_code ELSE product_servicecode END AS service
    FROM keyed WHERE line_item_line_item_type IN ('RIFee', 'SavingsPlanRecurringFee') AND arn <> ''
), terms AS (
    SELECT DISTINCT arn, bill_billing_period_start_date AS billing_period, bill_payer_account_id AS payer_id,
           line_item_usage_account_id AS account_id,
           CASE WHEN (savings_plan_savings_plan_a_r_n IS NOT NULL AND savings_plan_savings_plan_a_r_n <> '') THEN savings_plan_purchase_term WHEN (reservation_reservation_a_r_n IS NOT NULL AND reservation_reservation_a_r_n <> '') THEN pricing_lease_contract_length ELSE '' END AS term,
           CASE WHEN (savings_plan_savings_plan_a_r_n IS NOT NULL AND savings_plan_savings_plan_a_r_n <> '') THEN savings_plan_offering_type WHEN (reservation_reservation_a_r_n IS NOT NULL AND reservation_reservation_a_r_n <> '') THEN pricing_offering_class ELSE '' END AS offering,
           CASE WHEN (savings_plan_savings_plan_a_r_n IS NOT NULL AND savings_plan_savings_plan_a_r_n <> '') THEN savings_plan_payment_option WHEN (reservation_reservation_a_r_n IS NOT NULL AND reservation_reservation_a_r_n <> '') THEN pricing_purchase_option ELSE '' END AS payment
    FROM keyed WHERE arn <> ''
), inventory AS (
SELECT DISTINCT f.purchase_option,
       CASE WHEN f.purchase_option = 'Reserved' THEN f.purchase_option || ' ' || f.service || ' ' || t.offering
            WHEN f.purchase_option = 'SavingsPlan' THEN f.purchase_option || ' ' || t.offering ELSE 'NA' END AS label,
       f.arn, f.billing_period, f.payer_id, f.account_id, f.instance_type, f.end_time, t.term, t.offering, t.payment
FROM fees f LEFT JOIN terms t USING (arn, billing_period, payer_id, account_id)
WHERE f.end_time >= TIMESTAMP '2024-06-25 00:00:00')
SELECT row_number() OVER (ORDER BY i.label NULLS LAST, i.arn NULLS LAST, i.end_time NULLS LAST, i.account_id NULLS LAST,
                                   i.instance_type NULLS LAST, i.term NULLS LAST, i.payment NULLS LAST) AS position,
       i.account_id, l.account_name, i.label, i.arn, i.end_time, i.instance_type, i.term, i.payment
FROM inventory i JOIN listed l ON l.account_id = i.account_id
WHERE i.purchase_option = 'SavingsPlan'
)
UNION ALL
SELECT 'ri-purchased' AS sheet, count(*) AS row_count FROM (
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
), keyed AS (
    SELECT *, CASE WHEN (savings_plan_savings_plan_a_r_n IS NOT NULL AND savings_plan_savings_plan_a_r_n <> '') THEN savings_plan_savings_plan_a_r_n WHEN (reservation_reservation_a_r_n IS NOT NULL AND reservation_reservation_a_r_n <> '') THEN reservation_reservation_a_r_n ELSE '' END AS arn
    FROM cur WHERE bill_billing_period_start_date >= TIMESTAMP '2023-10-01 00:00:00'
      AND line_item_usage_account_id IN (SELECT account_id FROM listed)
), fees AS (
    SELECT DISTINCT arn, bill_billing_period_start_date AS billing_period, bill_payer_account_id AS payer_id,
           line_item_usage_account_id AS account_id,
           CASE WHEN (savings_plan_savings_plan_a_r_n IS NOT NULL AND savings_plan_savings_plan_a_r_n <> '') THEN CAST(CASE WHEN savings_plan_end_time IS NOT NULL AND trim(savings_plan_end_time) <> '' THEN TRY_CAST(savings_plan_end_time AS TIMESTAMPTZ) END AS TIMESTAMP)
                WHEN (reservation_reservation_a_r_n IS NOT NULL AND reservation_reservation_a_r_n <> '') THEN CAST(CASE WHEN reservation_end_time IS NOT NULL AND trim(reservation_end_time) <> '' THEN TRY_CAST(reservation_end_time AS TIMESTAMPTZ) END AS TIMESTAMP) END AS end_time,
           CASE WHEN (savings_plan_savings_plan_a_r_n IS NOT NULL AND savings_plan_savings_plan_a_r_n <> '') THEN 'SavingsPlan' WHEN (reservation_reservation_a_r_n IS NOT NULL AND reservation_reservation_a_r_n <> '') THEN 'Reserved'
                WHEN line_item_usage_type LIKE '%Spot%' THEN 'Spot' ELSE 'OnDemand' END AS purchase_option,
           CASE WHEN line_item_product_code = 'AWSElementalMediaLive' THEN string_split(line_item_line_item_description, 'reserved')[2] 
                WHEN (savings_plan_savings_plan_a_r_n IS NOT NULL AND savings_plan_savings_plan_a_r_n <> '') THEN product_instance_type
                ELSE string_split(line_item_line_item_description, ',')[2] END AS instance_type,
           CASE WHEN bill_billing_entity = 'AWS Marketplace' AND line_item_line_item_type NOT LIKE '%Discount%' THEN product_product_name
                WHEN product_servicecode = '' THEN line_item_product_code ELSE product_servicecode END AS service
    FROM keyed WHERE line_item_line_item_type IN ('RIFee', 'SavingsPlanRecurringFee') AND arn <> ''
), terms AS (
    SELECT DISTINCT arn, bill_billing_period_start_date AS billing_period, bill_payer_account_id AS payer_id,
           line_item_usage_account_id AS account_id,
           CASE WHEN (savings_plan_savings_plan_a_r_n IS NOT NULL AND savings_plan_savings_plan_a_r_n <> '') THEN savings_plan_purchase_term WHEN (reservation_reservation_a_r_n IS NOT NULL AND reservation_reservation_a_r_n <> '') THEN pricing_lease_contract_length ELSE '' END AS term,
           CASE WHEN (savings_plan_savings_plan_a_r_n IS NOT NULL AND savings_plan_savings_plan_a_r_n <> '') THEN savings_plan_offering_type WHEN (reservation_reservation_a_r_n IS NOT NULL AND reservation_reservation_a_r_n <> '') THEN pricing_offering_class ELSE '' END AS offering,
           CASE WHEN (savings_plan_savings_plan_a_r_n IS NOT NULL AND savings_plan_savings_plan_a_r_n <> '') THEN savings_plan_payment_option WHEN (reservation_reservation_a_r_n IS NOT NULL AND reservation_reservation_a_r_n <> '') THEN pricing_purchase_option ELSE '' END AS payment
    FROM keyed WHERE arn <> ''
), inventory AS (
SELECT DISTINCT f.purchase_option,
       CASE WHEN f.purchase_option = 'Reserved' THEN f.purchase_option || ' ' || f.service || ' ' || t.offering
            WHEN f.purchase_option = 'SavingsPlan' THEN f.purchase_option || ' ' || t.offering ELSE 'NA' END AS label,
       f.arn, f.billing_period, f.payer_id, f.account_id, f.instance_type, f.end_time, t.term, t.offering, t.payment
FROM fees f LEFT JOIN terms t USING (arn, billing_period, payer_id, account_id)
WHERE f.end_time >= TIMESTAMP '2024-06-25 00:00:00')
SELECT row_number() OVER (ORDER BY i.label NULLS LAST, i.arn NULLS LAST, i.end_time NULLS LAST, i.account_id NULLS LAST,
                                   i.instance_type NULLS LAST, i.term NULLS LAST, i.payment NULLS LAST) AS position,
       i.account_id, l.account_name, i.label, i.arn, i.end_time, i.instance_type, i.term, i.payment
FROM inventory i JOIN listed l ON l.account_id = i.account_id
WHERE i.purchase_option = 'Reserved'
)
