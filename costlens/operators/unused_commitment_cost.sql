-- unused commitment cost (DuckDB; standard report parameters)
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
), sp AS (
    SELECT line_item_usage_account_id AS account_id,
           CAST(date_trunc('month', line_item_usage_start_date) AS DATE) AS month,
           'SavingsPlan' AS purchase_option,
           sum(savings_plan_total_commitment_to_date) AS committed_cost,
           sum(savings_plan_used_commitment) AS used_cost
    FROM cur
    WHERE line_item_line_item_type = 'SavingsPlanRecurringFee' AND line_item_usage_account_id IS NOT NULL
    GROUP BY ALL
), ri AS (
    SELECT *, CAST(date_trunc('month', line_item_usage_start_date) AS DATE) AS month FROM cur
    WHERE reservation_reservation_a_r_n IS NOT NULL AND reservation_reservation_a_r_n <> ''
), fees AS (
    SELECT reservation_reservation_a_r_n AS arn, month, line_item_usage_account_id AS account_id,
           sum(line_item_usage_amount) AS purchased, sum(line_item_unblended_cost) AS fee
    FROM ri WHERE line_item_line_item_type = 'RIFee' AND line_item_usage_account_id IS NOT NULL
    GROUP BY ALL
), used AS (
    SELECT reservation_reservation_a_r_n AS arn, month, sum(line_item_usage_amount) AS used
    FROM ri WHERE line_item_line_item_type = 'DiscountedUsage' GROUP BY ALL
), per_arn AS (
    SELECT f.*, CASE WHEN f.purchased > 0
                     THEN greatest(f.purchased - coalesce(u.used, 0.0), 0.0) / f.purchased ELSE 0.0 END AS share
    FROM fees f LEFT JOIN used u USING (arn, month)
), rr AS (
    SELECT account_id, month, 'Reserved' AS purchase_option, sum(fee) AS committed_cost,
           sum(fee * (1.0 - share)) AS used_cost
    FROM per_arn GROUP BY ALL
)
SELECT account_id, month, purchase_option, committed_cost, used_cost, committed_cost - used_cost AS unused_cost
FROM (SELECT * FROM sp UNION ALL SELECT * FROM rr)
