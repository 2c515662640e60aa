-- sp coverage (DuckDB; standard report parameters)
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
)
SELECT DATE '2024-06-25' AS as_of, DATE '2024-04-26' AS window_start, account_id,
       CAST(round(cov) AS BIGINT) AS covered_spend, CAST(round(od) AS BIGINT) AS od_spend,
       CASE WHEN cov = 0 THEN 0 WHEN od = 0 THEN 100 WHEN cov + od = 0 THEN NULL
            ELSE CAST(round(100.0 * cov / (cov + od)) AS BIGINT) END AS coverage_pct
FROM rolled
