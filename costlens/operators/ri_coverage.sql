-- ri coverage (DuckDB; standard report parameters)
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
)
SELECT service, region, account_id, cov AS covered_hours, od AS od_hours,
       CASE WHEN cov = 0 THEN 0 WHEN od = 0 THEN 100 WHEN cov + od = 0 THEN NULL
            ELSE CAST(round(100.0 * cov / (cov + od)) AS BIGINT) END AS coverage_pct, CAST(round(cost) AS BIGINT) AS od_cost
FROM rolled
