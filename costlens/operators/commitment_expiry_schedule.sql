-- commitment expiry schedule (DuckDB; standard report parameters)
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
), c AS (
    SELECT CASE WHEN (savings_plan_savings_plan_a_r_n IS NOT NULL AND savings_plan_savings_plan_a_r_n <> '') THEN savings_plan_savings_plan_a_r_n ELSE reservation_reservation_a_r_n END AS arn,
           CASE WHEN (savings_plan_savings_plan_a_r_n IS NOT NULL AND savings_plan_savings_plan_a_r_n <> '') THEN 'SavingsPlan' ELSE 'Reserved' END AS purchase_option,
           CASE WHEN (savings_plan_savings_plan_a_r_n IS NOT NULL AND savings_plan_savings_plan_a_r_n <> '') THEN CAST(CASE WHEN savings_plan_end_time IS NOT NULL AND trim(savings_plan_end_time) <> '' THEN TRY_CAST(savings_plan_end_time AS TIMESTAMPTZ) END AS TIMESTAMP) ELSE CAST(CASE WHEN reservation_end_time IS NOT NULL AND trim(reservation_end_time) <> '' THEN TRY_CAST(reservation_end_time AS TIMESTAMPTZ) END AS TIMESTAMP) END AS end_time,
           line_item_usage_account_id AS account_id
    FROM cur WHERE (savings_plan_savings_plan_a_r_n IS NOT NULL AND savings_plan_savings_plan_a_r_n <> '') OR (reservation_reservation_a_r_n IS NOT NULL AND reservation_reservation_a_r_n <> '')
), per_arn AS (
    SELECT arn, min(purchase_option) FILTER (WHERE end_time IS NOT NULL) AS purchase_option,
           min(account_id) AS account_id, max(end_time) AS end_time
    FROM c GROUP BY arn HAVING max(end_time) IS NOT NULL
)
SELECT arn, purchase_option, account_id, end_time,
       CAST(CAST(end_time AS DATE) - DATE '2024-06-25' AS BIGINT) AS days_left,
       CASE WHEN CAST(end_time AS DATE) - DATE '2024-06-25' < 0 THEN 'expired'
            WHEN CAST(end_time AS DATE) - DATE '2024-06-25' <= 30 THEN '0-30'
            WHEN CAST(end_time AS DATE) - DATE '2024-06-25' <= 60 THEN '31-60'
            WHEN CAST(end_time AS DATE) - DATE '2024-06-25' <= 90 THEN '61-90' ELSE '>90' END AS bucket
FROM per_arn
