-- hourly sp eligible spend (DuckDB; standard report parameters)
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
)
SELECT line_item_usage_account_id AS account_id, date_trunc('hour', line_item_usage_start_date) AS hour,
       sum(pricing_public_on_demand_cost) AS spend, count(*) AS lines
FROM cur
WHERE line_item_line_item_type = 'Usage' AND line_item_usage_account_id IS NOT NULL AND ((product_servicecode = 'AmazonEC2' AND line_item_usage_type LIKE '%Box%' AND line_item_usage_type NOT LIKE '%Spot%')
        OR (product_servicecode = 'AmazonECS' AND line_item_usage_type LIKE '%Fargate%' AND line_item_usage_type NOT LIKE '%Spot%')
        OR product_servicecode = 'AWSLambda')
  AND line_item_usage_start_date >= TIMESTAMP '2024-04-26 00:00:00'
  AND line_item_usage_start_date < TIMESTAMP '2024-06-25 00:00:00'
GROUP BY ALL
