-- periods in which each commitment was billed to one owner without a break (DuckDB)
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
), monthly AS (
    SELECT CASE WHEN (savings_plan_savings_plan_a_r_n IS NOT NULL AND savings_plan_savings_plan_a_r_n <> '') THEN savings_plan_savings_plan_a_r_n WHEN (reservation_reservation_a_r_n IS NOT NULL AND reservation_reservation_a_r_n <> '') THEN reservation_reservation_a_r_n ELSE '' END AS arn,
           CAST(date_trunc('month', bill_billing_period_start_date) AS DATE) AS month,
           min(line_item_usage_account_id) AS account_id, sum(line_item_unblended_cost) AS fee_cost,
           max(nullif(CASE WHEN (savings_plan_savings_plan_a_r_n IS NOT NULL AND savings_plan_savings_plan_a_r_n <> '') THEN savings_plan_purchase_term ELSE pricing_lease_contract_length END, '')) AS term,
           max(nullif(CASE WHEN (savings_plan_savings_plan_a_r_n IS NOT NULL AND savings_plan_savings_plan_a_r_n <> '') THEN savings_plan_offering_type ELSE pricing_offering_class END, '')) AS offering,
           max(nullif(CASE WHEN (savings_plan_savings_plan_a_r_n IS NOT NULL AND savings_plan_savings_plan_a_r_n <> '') THEN savings_plan_payment_option ELSE pricing_purchase_option END, '')) AS payment
    FROM cur WHERE line_item_line_item_type IN ('RIFee', 'SavingsPlanRecurringFee') AND ((savings_plan_savings_plan_a_r_n IS NOT NULL AND savings_plan_savings_plan_a_r_n <> '') OR (reservation_reservation_a_r_n IS NOT NULL AND reservation_reservation_a_r_n <> ''))
    GROUP BY 1, 2
), numbered AS (
    -- months in a row keep the distance between their number and their rank among one owner's months
    SELECT *, year(month) * 12 + month(month)
              - row_number() OVER (PARTITION BY arn, account_id ORDER BY month) AS island
    FROM monthly
), periods AS (
    SELECT arn, account_id, min(month) AS first_month, max(month) AS last_month, count(*) AS months,
           max(term) AS term, max(offering) AS offering, max(payment) AS payment, sum(fee_cost) AS fee_cost
    FROM numbered GROUP BY arn, account_id, island
)
SELECT arn, account_id, first_month, last_month, months,
       date_diff('month', lag(last_month) OVER (PARTITION BY arn ORDER BY first_month), first_month) - 1 AS gap_months,
       term, offering, payment, fee_cost
FROM periods
