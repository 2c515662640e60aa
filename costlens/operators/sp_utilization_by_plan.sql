-- sp utilization by plan (DuckDB; standard report parameters)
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
SELECT savings_plan_savings_plan_a_r_n AS arn, min(line_item_usage_account_id) AS account_id, count(DISTINCT date_trunc('hour', line_item_usage_start_date)) AS fee_hours, sum(savings_plan_total_commitment_to_date) AS total_commitment,
       sum(savings_plan_used_commitment) AS used_commitment,
       sum(savings_plan_total_commitment_to_date) - sum(savings_plan_used_commitment) AS unused_commitment,
       100.0 * sum(savings_plan_used_commitment) / nullif(sum(savings_plan_total_commitment_to_date), 0) AS utilization_pct
FROM cur
WHERE line_item_line_item_type = 'SavingsPlanRecurringFee'
  AND line_item_usage_start_date >= TIMESTAMP '2024-04-26 00:00:00' AND line_item_usage_start_date < TIMESTAMP '2024-06-25 00:00:00'
  AND (savings_plan_savings_plan_a_r_n IS NOT NULL AND savings_plan_savings_plan_a_r_n <> '')
GROUP BY savings_plan_savings_plan_a_r_n
