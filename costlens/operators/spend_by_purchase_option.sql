-- spend by purchase option (DuckDB; standard report parameters)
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
SELECT line_item_usage_account_id AS account_id, bill_billing_period_start_date AS billing_period,
       CASE WHEN (savings_plan_savings_plan_a_r_n IS NOT NULL AND savings_plan_savings_plan_a_r_n <> '') THEN 'SavingsPlan' WHEN (reservation_reservation_a_r_n IS NOT NULL AND reservation_reservation_a_r_n <> '') THEN 'Reserved'
            WHEN coalesce(line_item_usage_type LIKE '%Spot%', false) THEN 'Spot' ELSE 'OnDemand' END AS purchase_option,
       sum(line_item_unblended_cost) AS unblended_cost, sum(pricing_public_on_demand_cost) AS public_on_demand_cost,
       count(*) AS lines
FROM cur
WHERE line_item_line_item_type IN ('Usage', 'SavingsPlanCoveredUsage', 'DiscountedUsage')
  AND line_item_usage_account_id IS NOT NULL
GROUP BY 1, 2, 3
