-- the month's bill by account and team, commitment fees charged to the commitment's users (DuckDB)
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
), named AS (
    SELECT bill_billing_period_start_date AS billing_period, line_item_usage_account_id AS account_id, coalesce(trim(lower(resource_tags_user_team), E' \t\r\n\x0b\f'), '') AS team,
           CASE WHEN (savings_plan_savings_plan_a_r_n IS NOT NULL AND savings_plan_savings_plan_a_r_n <> '') THEN savings_plan_savings_plan_a_r_n WHEN (reservation_reservation_a_r_n IS NOT NULL AND reservation_reservation_a_r_n <> '') THEN reservation_reservation_a_r_n ELSE '' END AS arn,
           line_item_line_item_type IN ('RIFee', 'SavingsPlanRecurringFee') AS fee_type,
           line_item_line_item_type IN ('SavingsPlanCoveredUsage', 'DiscountedUsage') AS covered,
           line_item_unblended_cost AS cost, greatest(coalesce(pricing_public_on_demand_cost, 0), 0) AS used
    FROM cur
), fees AS (
    SELECT arn, billing_period, sum(cost) AS fee, min(account_id) AS owner FROM named
    WHERE fee_type AND arn <> '' GROUP BY 1, 2
), usage AS (
    SELECT arn, billing_period, account_id, team, sum(used) AS used FROM named
    WHERE covered AND arn <> '' GROUP BY 1, 2, 3, 4 HAVING sum(used) > 0
), charges AS (
    SELECT billing_period, account_id, team, cost AS direct_cost, 0 AS commitment_cost FROM named
    WHERE NOT (fee_type AND arn <> '')
    UNION ALL
    SELECT u.billing_period, u.account_id, u.team, 0, fee * used / sum(used) OVER (PARTITION BY u.arn, u.billing_period)
    FROM usage u JOIN fees f ON u.arn = f.arn AND u.billing_period = f.billing_period
    UNION ALL
    SELECT billing_period, owner, '', 0, fee FROM fees f
    WHERE NOT EXISTS (FROM usage u WHERE u.arn = f.arn AND u.billing_period = f.billing_period)
)
SELECT billing_period, account_id, team, sum(direct_cost) AS direct_cost, sum(commitment_cost) AS commitment_cost,
       sum(direct_cost) + sum(commitment_cost) AS total_cost
FROM charges GROUP BY 1, 2, 3
