-- recommend ri (DuckDB; standard report parameters)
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
), svc AS (
    SELECT * FROM (VALUES ('RDS'), ('AmazonElastiCache')) v(pattern)
), u AS (
    SELECT s.pattern AS service, c.line_item_usage_account_id AS account_id, c.product_region AS region,
           c.product_instance_type AS instance_type,
           CASE s.pattern WHEN 'RDS' THEN c.product_database_engine ELSE c.product_cache_engine END AS engine,
           CAST(floor(date_diff('second', TIMESTAMP '2024-04-26 00:00:00', c.line_item_usage_start_date) / 86400.0) AS INTEGER) AS bucket,
           c.line_item_usage_amount, c.line_item_unblended_cost, c.line_item_normalization_factor
    FROM cur c JOIN svc s ON contains(c.line_item_product_code, s.pattern)
    WHERE c.line_item_line_item_type = 'Usage' AND c.line_item_usage_account_id IS NOT NULL
      AND c.line_item_usage_start_date >= TIMESTAMP '2024-04-26 00:00:00'
      AND c.line_item_usage_start_date < TIMESTAMP '2024-06-25 00:00:00'
      AND (contains(c.line_item_line_item_description, 'instance hour (or partial hour)')
           OR contains(c.line_item_line_item_description, 'running'))
), keyed AS (
    SELECT service, account_id, region, instance_type, engine, sum(line_item_usage_amount) AS hours,
           sum(line_item_unblended_cost) AS cost, max(line_item_normalization_factor) AS nf
    FROM u GROUP BY ALL
), b AS (
    SELECT service, account_id, region, instance_type, engine, bucket, sum(line_item_usage_amount) / 24 AS x
    FROM u GROUP BY ALL
), grid AS (
    SELECT k.service, k.account_id, k.region, k.instance_type, k.engine, g.bucket
    FROM keyed k CROSS JOIN range(0, 60) g(bucket)
), full_series AS (
    SELECT grid.*, coalesce(b.x, 0.0) AS x FROM grid LEFT JOIN b
      ON b.service = grid.service AND b.account_id = grid.account_id AND b.region IS NOT DISTINCT FROM grid.region
     AND b.instance_type IS NOT DISTINCT FROM grid.instance_type AND b.engine IS NOT DISTINCT FROM grid.engine
     AND b.bucket = grid.bucket
), q AS (
    SELECT service, account_id, region, instance_type, engine, CAST(floor(x) AS BIGINT) AS quantity FROM full_series
    QUALIFY row_number() OVER (PARTITION BY service, account_id, region, instance_type, engine ORDER BY x DESC) = 37
), util AS (
    SELECT q.service, q.account_id, q.region, q.instance_type, q.engine, q.quantity,
           sum(least(f.x, q.quantity)) / (60.0 * q.quantity) AS u
    FROM q JOIN full_series f
      ON f.service = q.service AND f.account_id = q.account_id AND f.region IS NOT DISTINCT FROM q.region
     AND f.instance_type IS NOT DISTINCT FROM q.instance_type AND f.engine IS NOT DISTINCT FROM q.engine
    WHERE q.quantity >= 1
    GROUP BY q.service, q.account_id, q.region, q.instance_type, q.engine, q.quantity
)
SELECT t.service, t.account_id, t.region, t.instance_type, t.engine, t.quantity, 100 * t.u AS utilization_pct,
       t.quantity * k.nf AS normalized_units,
       730 * (k.cost / nullif(k.hours, 0)) * t.quantity * (t.u - 0.6) AS monthly_savings,
       12 * 0.6 / nullif(t.u, 0) AS break_even_months
FROM util t JOIN keyed k
  ON k.service = t.service AND k.account_id = t.account_id AND k.region IS NOT DISTINCT FROM t.region
 AND k.instance_type IS NOT DISTINCT FROM t.instance_type AND k.engine IS NOT DISTINCT FROM t.engine
