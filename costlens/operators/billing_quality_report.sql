-- billing quality report (DuckDB; standard report parameters)
WITH rows_per AS (
    SELECT assembly_id, bill_payer_account_id, bill_billing_period_start_date,
           max(delivered_at) AS delivered_at, count(*) AS row_count
    FROM billing_lines GROUP BY ALL
), dist AS (
    SELECT DISTINCT * FROM billing_lines
), issues AS (
    SELECT assembly_id, bill_payer_account_id, bill_billing_period_start_date,
           count(*) AS distinct_rows,
           count(*) FILTER (WHERE line_item_usage_account_id IS NULL) AS null_account,
           count(*) FILTER (WHERE product_servicecode IS NULL) AS null_servicecode,
           count(*) FILTER (WHERE ((savings_plan_savings_plan_a_r_n IS NOT NULL AND savings_plan_savings_plan_a_r_n <> '') AND savings_plan_end_time <> '' AND CAST(CASE WHEN savings_plan_end_time IS NOT NULL AND trim(savings_plan_end_time) <> '' THEN TRY_CAST(savings_plan_end_time AS TIMESTAMPTZ) END AS TIMESTAMP) IS NULL)
                               OR ((reservation_reservation_a_r_n IS NOT NULL AND reservation_reservation_a_r_n <> '') AND reservation_end_time <> '' AND CAST(CASE WHEN reservation_end_time IS NOT NULL AND trim(reservation_end_time) <> '' THEN TRY_CAST(reservation_end_time AS TIMESTAMPTZ) END AS TIMESTAMP) IS NULL)) AS bad_end_time,
           count(*) FILTER (WHERE line_item_unblended_cost < 0) AS negative_cost,
           count(*) FILTER (WHERE line_item_usage_start_date < bill_billing_period_start_date) AS before_period
    FROM dist GROUP BY ALL
), per AS (
    SELECT * FROM rows_per JOIN issues USING (assembly_id, bill_payer_account_id, bill_billing_period_start_date)
)
SELECT assembly_id, bill_payer_account_id AS payer_id, bill_billing_period_start_date AS billing_period,
       delivered_at, row_count, distinct_rows, row_count - distinct_rows AS repeated_rows,
       row_number() OVER (PARTITION BY bill_payer_account_id, bill_billing_period_start_date
                          ORDER BY delivered_at DESC, assembly_id DESC) > 1 AS superseded,
       null_account, null_servicecode, bad_end_time, negative_cost, before_period
FROM per
