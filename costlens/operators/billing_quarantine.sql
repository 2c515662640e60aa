-- billing quarantine (DuckDB; standard report parameters)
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
), checked AS (
    SELECT *, CASE
        WHEN line_item_usage_account_id IS NULL THEN 'missing_account'
        WHEN line_item_usage_end_date < line_item_usage_start_date THEN 'bad_interval'
        WHEN ((savings_plan_savings_plan_a_r_n IS NOT NULL AND savings_plan_savings_plan_a_r_n <> '') AND savings_plan_end_time <> '' AND CAST(CASE WHEN savings_plan_end_time IS NOT NULL AND trim(savings_plan_end_time) <> '' THEN TRY_CAST(savings_plan_end_time AS TIMESTAMPTZ) END AS TIMESTAMP) IS NULL)
          OR ((reservation_reservation_a_r_n IS NOT NULL AND reservation_reservation_a_r_n <> '') AND reservation_end_time <> '' AND CAST(CASE WHEN reservation_end_time IS NOT NULL AND trim(reservation_end_time) <> '' THEN TRY_CAST(reservation_end_time AS TIMESTAMPTZ) END AS TIMESTAMP) IS NULL) THEN 'bad_end_time'
        END AS reason
    FROM cur
)
SELECT identity_line_item_id, identity_time_interval, assembly_id, bill_payer_account_id,
       bill_billing_period_start_date, line_item_line_item_type, reason
FROM checked WHERE reason IS NOT NULL
