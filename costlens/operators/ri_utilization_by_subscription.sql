-- ri utilization by subscription (DuckDB; standard report parameters)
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
), w AS (
    SELECT * FROM cur WHERE (reservation_reservation_a_r_n IS NOT NULL AND reservation_reservation_a_r_n <> '')
      AND line_item_usage_start_date >= TIMESTAMP '2024-04-26 00:00:00'
      AND line_item_usage_start_date < TIMESTAMP '2024-06-25 00:00:00'
)
SELECT reservation_reservation_a_r_n AS arn,
       min(CASE WHEN line_item_line_item_type = 'RIFee' THEN line_item_product_code END) AS service,
       min(CASE WHEN line_item_line_item_type = 'RIFee' THEN line_item_usage_account_id END) AS account_id,
       sum(CASE WHEN line_item_line_item_type = 'RIFee' THEN line_item_usage_amount ELSE 0.0 END) AS purchased_hours,
       sum(CASE WHEN line_item_line_item_type = 'DiscountedUsage' THEN line_item_usage_amount ELSE 0.0 END) AS used_hours,
       100.0 * sum(CASE WHEN line_item_line_item_type = 'DiscountedUsage' THEN line_item_usage_amount ELSE 0.0 END)
         / nullif(sum(CASE WHEN line_item_line_item_type = 'RIFee' THEN line_item_usage_amount ELSE 0.0 END), 0) AS utilization_pct
FROM w GROUP BY 1
HAVING count(*) FILTER (WHERE line_item_line_item_type = 'RIFee') > 0
