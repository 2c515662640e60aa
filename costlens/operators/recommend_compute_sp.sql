-- recommend compute sp (DuckDB; standard report parameters)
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
), b AS (
    SELECT line_item_usage_account_id AS account_id, CAST(floor(date_diff('second', TIMESTAMP '2024-04-26 00:00:00', line_item_usage_start_date) / 86400.0) AS INTEGER) AS bucket, sum(pricing_public_on_demand_cost) AS x
    FROM cur
    WHERE line_item_line_item_type = 'Usage' AND line_item_usage_account_id IS NOT NULL AND ((product_servicecode = 'AmazonEC2' AND line_item_usage_type LIKE '%Box%' AND line_item_usage_type NOT LIKE '%Spot%')
        OR (product_servicecode = 'AmazonECS' AND line_item_usage_type LIKE '%Fargate%' AND line_item_usage_type NOT LIKE '%Spot%')
        OR product_servicecode = 'AWSLambda')
      AND line_item_usage_start_date >= TIMESTAMP '2024-04-26 00:00:00'
      AND line_item_usage_start_date < TIMESTAMP '2024-06-25 00:00:00'
    GROUP BY ALL
), grid AS (
    SELECT k.*, g.bucket FROM (SELECT DISTINCT account_id FROM b) k CROSS JOIN range(0, 60) g(bucket)
), full_series AS (
    SELECT grid.*, coalesce(b.x, 0.0) AS x FROM grid LEFT JOIN b USING (account_id, bucket)
), lvl AS (
    SELECT account_id, x AS level FROM full_series
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY x DESC) = 46
)
SELECT f.account_id, l.level * 0.75 / 24 AS hourly_commitment,
       sum(least(f.x, l.level)) - 60 * l.level * 0.75 AS savings_amount,
       100.0 * (sum(least(f.x, l.level)) - 60 * l.level * 0.75) / nullif(sum(f.x), 0) AS savings_pct
FROM full_series f JOIN lvl l USING (account_id)
WHERE l.level > 0
GROUP BY f.account_id, l.level
