-- billing ingest summary (DuckDB)
WITH deliveries AS (
    SELECT bill_payer_account_id AS p, bill_billing_period_start_date AS d, assembly_id AS a,
           max(delivered_at) AS t
    FROM billing_lines GROUP BY ALL
), newest AS (
    SELECT p, d, a, t FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY p, d ORDER BY t DESC, a DESC) = 1
), rows_of_newest AS (
    SELECT b.*, CASE
        WHEN line_item_usage_account_id IS NULL THEN 'missing_account'
        WHEN line_item_usage_end_date < line_item_usage_start_date THEN 'bad_interval'
        WHEN ((savings_plan_savings_plan_a_r_n IS NOT NULL AND savings_plan_savings_plan_a_r_n <> '') AND savings_plan_end_time <> '' AND CAST(CASE WHEN savings_plan_end_time IS NOT NULL AND trim(savings_plan_end_time) <> '' THEN TRY_CAST(savings_plan_end_time AS TIMESTAMPTZ) END AS TIMESTAMP) IS NULL)
          OR ((reservation_reservation_a_r_n IS NOT NULL AND reservation_reservation_a_r_n <> '') AND reservation_end_time <> '' AND CAST(CASE WHEN reservation_end_time IS NOT NULL AND trim(reservation_end_time) <> '' THEN TRY_CAST(reservation_end_time AS TIMESTAMPTZ) END AS TIMESTAMP) IS NULL) THEN 'bad_end_time'
        END AS reason
    FROM billing_lines b JOIN newest n
      ON b.bill_payer_account_id = n.p AND b.bill_billing_period_start_date = n.d AND b.assembly_id = n.a
), counts AS (
    SELECT bill_payer_account_id AS p, bill_billing_period_start_date AS d, count(*) AS rows_delivered,
           count(*) FILTER (WHERE reason IS NOT NULL) AS rows_quarantined
    FROM rows_of_newest GROUP BY ALL
), loaded AS (
    SELECT bill_payer_account_id AS p, bill_billing_period_start_date AS d, count(*) AS rows_loaded,
           sum(line_item_unblended_cost) AS unblended_cost
    FROM (SELECT DISTINCT * EXCLUDE (reason) FROM rows_of_newest WHERE reason IS NULL) GROUP BY ALL
)
SELECT n.p AS payer_id, n.d AS billing_period, n.a AS assembly_id, n.t AS delivered_at,
       c.rows_delivered, coalesce(l.rows_loaded, 0) AS rows_loaded, c.rows_quarantined, l.unblended_cost
FROM newest n JOIN counts c ON c.p = n.p AND c.d = n.d
LEFT JOIN loaded l ON l.p = n.p AND l.d = n.d
