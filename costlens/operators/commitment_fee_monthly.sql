-- commitment fee monthly (DuckDB; standard report parameters)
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
SELECT CASE WHEN (savings_plan_savings_plan_a_r_n IS NOT NULL AND savings_plan_savings_plan_a_r_n <> '') THEN savings_plan_savings_plan_a_r_n ELSE reservation_reservation_a_r_n END AS arn,
       bill_billing_period_start_date AS billing_period,
       min(CASE WHEN (savings_plan_savings_plan_a_r_n IS NOT NULL AND savings_plan_savings_plan_a_r_n <> '') THEN 'SavingsPlan' ELSE 'Reserved' END) AS purchase_option,
       min(line_item_usage_account_id) AS account_id, count(*) AS fee_lines,
       sum(line_item_unblended_cost) AS fee_cost, sum(line_item_usage_amount) AS usage_amount
FROM cur
WHERE line_item_line_item_type IN ('RIFee', 'SavingsPlanRecurringFee') AND ((savings_plan_savings_plan_a_r_n IS NOT NULL AND savings_plan_savings_plan_a_r_n <> '') OR (reservation_reservation_a_r_n IS NOT NULL AND reservation_reservation_a_r_n <> ''))
GROUP BY 1, 2
