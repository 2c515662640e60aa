-- delivery restatement diff (DuckDB; standard report parameters)
WITH deliveries AS (
    SELECT bill_payer_account_id AS p, bill_billing_period_start_date AS d, assembly_id AS a,
           max(delivered_at) AS t
    FROM billing_lines GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY p, d ORDER BY t DESC, a DESC) AS rk FROM deliveries
), pairs AS (
    SELECT n.p, n.d, n.a AS new_a, o.a AS old_a
    FROM ranked n JOIN ranked o ON n.p = o.p AND n.d = o.d AND n.rk = 1 AND o.rk = 2
), new_rows AS (
    SELECT DISTINCT b.* FROM billing_lines b JOIN pairs x
      ON b.bill_payer_account_id = x.p AND b.bill_billing_period_start_date = x.d AND b.assembly_id = x.new_a
), old_rows AS (
    SELECT DISTINCT b.* FROM billing_lines b JOIN pairs x
      ON b.bill_payer_account_id = x.p AND b.bill_billing_period_start_date = x.d AND b.assembly_id = x.old_a
), cmp AS (
    SELECT coalesce(n.bill_payer_account_id, o.bill_payer_account_id) AS p,
           coalesce(n.bill_billing_period_start_date, o.bill_billing_period_start_date) AS d,
           n.identity_line_item_id IS NOT NULL AS in_new, o.identity_line_item_id IS NOT NULL AS in_old,
           n.line_item_unblended_cost AS new_cost, o.line_item_unblended_cost AS old_cost
    FROM new_rows n FULL OUTER JOIN old_rows o
      ON n.bill_payer_account_id = o.bill_payer_account_id
     AND n.bill_billing_period_start_date = o.bill_billing_period_start_date
     AND n.identity_line_item_id = o.identity_line_item_id
     AND n.identity_time_interval = o.identity_time_interval
), stats AS (
    SELECT p, d,
           count(*) FILTER (WHERE in_new AND NOT in_old) AS lines_added,
           count(*) FILTER (WHERE in_old AND NOT in_new) AS lines_dropped,
           count(*) FILTER (WHERE in_new AND in_old AND new_cost IS DISTINCT FROM old_cost) AS lines_changed,
           sum(old_cost) AS cost_old, sum(new_cost) AS cost_new
    FROM cmp GROUP BY p, d
)
SELECT x.p AS payer_id, x.d AS billing_period, x.new_a AS new_assembly_id, x.old_a AS old_assembly_id,
       coalesce(s.lines_added, 0) AS lines_added, coalesce(s.lines_dropped, 0) AS lines_dropped,
       coalesce(s.lines_changed, 0) AS lines_changed, s.cost_old, s.cost_new
FROM pairs x LEFT JOIN stats s ON x.p = s.p AND x.d = s.d
