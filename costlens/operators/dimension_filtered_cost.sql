-- dimension filtered cost (DuckDB; standard report parameters)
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
)
SELECT line_item_usage_account_id AS account_id, product_servicecode AS service,
       CAST(date_trunc('month', line_item_usage_start_date) AS DATE) AS month,
       sum(line_item_unblended_cost) AS unblended_cost, sum(line_item_usage_amount) AS usage_amount,
       count(*) AS line_count
FROM cur
WHERE line_item_usage_account_id IN (SELECT account_id FROM listed)
  AND product_servicecode IN ('AmazonEC2', 'AmazonRDS', 'AmazonElastiCache')
  AND line_item_usage_start_date >= TIMESTAMP '2024-01-01 00:00:00'
  AND line_item_usage_start_date < TIMESTAMP '2024-07-01 00:00:00'
GROUP BY ALL
