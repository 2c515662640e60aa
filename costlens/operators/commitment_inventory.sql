-- commitment inventory (DuckDB; standard report parameters)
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
), cleaned AS (
    SELECT line_no, regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\s+$', '') AS clean
    FROM account_list_lines
), split1 AS (
    SELECT line_no, clean, regexp_extract(clean, '^("(?:[^"]|"")*"|[^,]*)', 1) AS raw1
    FROM cleaned WHERE clean <> ''
), split2 AS (
    SELECT line_no, raw1,
           CASE WHEN length(clean) > length(raw1)
                THEN regexp_extract(substr(clean, length(raw1) + 2), '^("(?:[^"]|"")*"|[^,]*)', 1) END AS raw2
    FROM split1
), fields AS (
    SELECT line_no,
           CASE WHEN raw1 LIKE '"%' THEN replace(substr(raw1, 2, length(raw1) - 2), '""', '"') ELSE raw1 END AS account_id,
           coalesce(CASE WHEN raw2 LIKE '"%' THEN replace(substr(raw2, 2, length(raw2) - 2), '""', '"') ELSE raw2 END, '') AS account_name
    FROM split2
), listed AS (
    SELECT account_id, arg_max(account_name, line_no) AS account_name,
           row_number() OVER (ORDER BY min(line_no)) AS account_ordinal
    FROM fields GROUP BY account_id
), keyed AS (
    SELECT *, CASE WHEN (savings_plan_savings_plan_a_r_n IS NOT NULL AND savings_plan_savings_plan_a_r_n <> '') THEN savings_plan_savings_plan_a_r_n WHEN (reservation_reservation_a_r_n IS NOT NULL AND reservation_reservation_a_r_n <> '') THEN reservation_reservation_a_r_n ELSE '' END AS arn
    FROM cur WHERE bill_billing_period_start_date >= TIMESTAMP '2023-10-01 00:00:00'
      AND line_item_usage_account_id IN (SELECT account_id FROM listed)
), fees AS (
    SELECT DISTINCT arn, bill_billing_period_start_date AS billing_period, bill_payer_account_id AS payer_id,
           line_item_usage_account_id AS account_id,
           CASE WHEN (savings_plan_savings_plan_a_r_n IS NOT NULL AND savings_plan_savings_plan_a_r_n <> '') THEN CAST(CASE WHEN savings_plan_end_time IS NOT NULL AND trim(savings_plan_end_time) <> '' THEN TRY_CAST(savings_plan_end_time AS TIMESTAMPTZ) END AS TIMESTAMP)
                WHEN (reservation_reservation_a_r_n IS NOT NULL AND reservation_reservation_a_r_n <> '') THEN CAST(CASE WHEN reservation_end_time IS NOT NULL AND trim(reservation_end_time) <> '' THEN TRY_CAST(reservation_end_time AS TIMESTAMPTZ) END AS TIMESTAMP) END AS end_time,
           CASE WHEN (savings_plan_savings_plan_a_r_n IS NOT NULL AND savings_plan_savings_plan_a_r_n <> '') THEN 'SavingsPlan' WHEN (reservation_reservation_a_r_n IS NOT NULL AND reservation_reservation_a_r_n <> '') THEN 'Reserved'
                WHEN line_item_usage_type LIKE '%Spot%' THEN 'Spot' ELSE 'OnDemand' END AS purchase_option,
           CASE WHEN line_item_product_code = 'AWSElementalMediaLive' THEN string_split(line_item_line_item_description, 'reserved')[2] 
                WHEN (savings_plan_savings_plan_a_r_n IS NOT NULL AND savings_plan_savings_plan_a_r_n <> '') THEN product_instance_type
                ELSE string_split(line_item_line_item_description, ',')[2] END AS instance_type,
           CASE WHEN bill_billing_entity = 'AWS Marketplace' AND line_item_line_item_type NOT LIKE '%Discount%' THEN product_product_name
                WHEN product_servicecode = '' THEN line_item_product_code ELSE product_servicecode END AS service
    FROM keyed WHERE line_item_line_item_type IN ('RIFee', 'SavingsPlanRecurringFee') AND arn <> ''
), terms AS (
    SELECT DISTINCT arn, bill_billing_period_start_date AS billing_period, bill_payer_account_id AS payer_id,
           line_item_usage_account_id AS account_id,
           CASE WHEN (savings_plan_savings_plan_a_r_n IS NOT NULL AND savings_plan_savings_plan_a_r_n <> '') THEN savings_plan_purchase_term WHEN (reservation_reservation_a_r_n IS NOT NULL AND reservation_reservation_a_r_n <> '') THEN pricing_lease_contract_length ELSE '' END AS term,
           CASE WHEN (savings_plan_savings_plan_a_r_n IS NOT NULL AND savings_plan_savings_plan_a_r_n <> '') THEN savings_plan_offering_type WHEN (reservation_reservation_a_r_n IS NOT NULL AND reservation_reservation_a_r_n <> '') THEN pricing_offering_class ELSE '' END AS offering,
           CASE WHEN (savings_plan_savings_plan_a_r_n IS NOT NULL AND savings_plan_savings_plan_a_r_n <> '') THEN savings_plan_payment_option WHEN (reservation_reservation_a_r_n IS NOT NULL AND reservation_reservation_a_r_n <> '') THEN pricing_purchase_option ELSE '' END AS payment
    FROM keyed WHERE arn <> ''
)
SELECT DISTINCT f.purchase_option,
       CASE WHEN f.purchase_option = 'Reserved' THEN f.purchase_option || ' ' || f.service || ' ' || t.offering
            WHEN f.purchase_option = 'SavingsPlan' THEN f.purchase_option || ' ' || t.offering ELSE 'NA' END AS label,
       f.arn, f.billing_period, f.payer_id, f.account_id, f.instance_type, f.end_time, t.term, t.offering, t.payment
FROM fees f LEFT JOIN terms t USING (arn, billing_period, payer_id, account_id)
WHERE f.end_time >= TIMESTAMP '2024-06-25 00:00:00'
