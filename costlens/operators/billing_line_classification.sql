-- billing line classification (DuckDB; standard report parameters)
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
)
SELECT identity_line_item_id, identity_time_interval, assembly_id,
       CASE WHEN (savings_plan_savings_plan_a_r_n IS NOT NULL AND savings_plan_savings_plan_a_r_n <> '') THEN 'SavingsPlan' WHEN (reservation_reservation_a_r_n IS NOT NULL AND reservation_reservation_a_r_n <> '') THEN 'Reserved'
            WHEN coalesce(line_item_usage_type LIKE '%Spot%', false) THEN 'Spot' ELSE 'OnDemand' END AS purchase_option,
       CASE WHEN (savings_plan_savings_plan_a_r_n IS NOT NULL AND savings_plan_savings_plan_a_r_n <> '') THEN savings_plan_savings_plan_a_r_n WHEN (reservation_reservation_a_r_n IS NOT NULL AND reservation_reservation_a_r_n <> '') THEN reservation_reservation_a_r_n ELSE '' END AS commitment_arn,
       CASE WHEN (savings_plan_savings_plan_a_r_n IS NOT NULL AND savings_plan_savings_plan_a_r_n <> '') THEN CAST(CASE WHEN savings_plan_end_time IS NOT NULL AND trim(savings_plan_end_time) <> '' THEN TRY_CAST(savings_plan_end_time AS TIMESTAMPTZ) END AS TIMESTAMP) WHEN (reservation_reservation_a_r_n IS NOT NULL AND reservation_reservation_a_r_n <> '') THEN CAST(CASE WHEN reservation_end_time IS NOT NULL AND trim(reservation_end_time) <> '' THEN TRY_CAST(reservation_end_time AS TIMESTAMPTZ) END AS TIMESTAMP) END AS commitment_end,
       CASE WHEN (savings_plan_savings_plan_a_r_n IS NOT NULL AND savings_plan_savings_plan_a_r_n <> '') THEN savings_plan_purchase_term WHEN (reservation_reservation_a_r_n IS NOT NULL AND reservation_reservation_a_r_n <> '') THEN pricing_lease_contract_length ELSE '' END AS term,
       CASE WHEN (savings_plan_savings_plan_a_r_n IS NOT NULL AND savings_plan_savings_plan_a_r_n <> '') THEN savings_plan_offering_type WHEN (reservation_reservation_a_r_n IS NOT NULL AND reservation_reservation_a_r_n <> '') THEN pricing_offering_class ELSE '' END AS offering,
       CASE WHEN (savings_plan_savings_plan_a_r_n IS NOT NULL AND savings_plan_savings_plan_a_r_n <> '') THEN savings_plan_payment_option WHEN (reservation_reservation_a_r_n IS NOT NULL AND reservation_reservation_a_r_n <> '') THEN pricing_purchase_option ELSE '' END AS payment,
       CASE WHEN bill_billing_entity = 'AWS Marketplace' AND line_item_line_item_type NOT LIKE '%Discount%' THEN product_product_name
            WHEN product_servicecode = '' THEN line_item_product_code ELSE product_servicecode END AS service,
       CASE WHEN line_item_product_code = 'AmazonEC2' AND line_item_line_item_type = 'Usage' AND line_item_usage_type LIKE '%Spot%'
            THEN string_split(line_item_line_item_description, ' ')[1] ELSE product_instance_type END AS usage_instance_type
FROM cur
