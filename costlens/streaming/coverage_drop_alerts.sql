-- billing periods whose coverage lies ten points or more below the account's period before (DuckDB)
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
), levels AS (
    SELECT line_item_usage_account_id AS account_id, bill_billing_period_start_date AS billing_period,
           100 * coalesce(sum(pricing_public_on_demand_cost)
                          FILTER (line_item_line_item_type = 'SavingsPlanCoveredUsage'), 0)
               / sum(pricing_public_on_demand_cost) AS level
    FROM cur
    WHERE line_item_line_item_type IN ('Usage', 'SavingsPlanCoveredUsage') AND line_item_usage_account_id IS NOT NULL
      AND ((product_servicecode = 'AmazonEC2' AND contains(line_item_usage_type, 'Box') AND NOT contains(line_item_usage_type, 'Spot'))
           OR (product_servicecode = 'AmazonECS' AND contains(line_item_usage_type, 'Fargate') AND NOT contains(line_item_usage_type, 'Spot'))
           OR product_servicecode = 'AWSLambda')
    GROUP BY 1, 2 HAVING sum(pricing_public_on_demand_cost) > 0
), pairs AS (
    SELECT *, lag(billing_period) OVER w AS previous_period, lag(level) OVER w AS previous_level
    FROM levels WINDOW w AS (PARTITION BY account_id ORDER BY billing_period)
)
SELECT * FROM pairs WHERE level <= previous_level - 10
