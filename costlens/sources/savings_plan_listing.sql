-- savings plan listing (DuckDB; standard report parameters)
WITH sdocs AS (
    SELECT response_id, CASE WHEN json_valid(body) THEN json_extract(body, '$.savingsPlans') END AS arr
    FROM savings_plan_responses
), sidx AS (
    SELECT *, unnest(range(0, CASE WHEN json_type(arr) = 'ARRAY' THEN CAST(json_array_length(arr) AS BIGINT) ELSE 0 END)) AS i FROM sdocs
), plans AS (
    SELECT response_id, CAST(i AS INTEGER) AS plan_index, json_extract_string(p, '$.savingsPlanArn') AS arn,
           TRY_CAST(trim(json_extract_string(p, '$.commitment')) AS DOUBLE) AS commitment, json_extract_string(p, '$.state') AS state,
           json_extract_string(p, '$.savingsPlanType') AS plan_type, json_extract_string(p, '$.paymentOption') AS payment_option,
           CAST(CASE WHEN json_extract_string(p, '$.start') IS NOT NULL AND trim(json_extract_string(p, '$.start')) <> '' THEN TRY_CAST(json_extract_string(p, '$.start') AS TIMESTAMPTZ) END AS TIMESTAMP) AS start_time, CAST(CASE WHEN json_extract_string(p, '$.end') IS NOT NULL AND trim(json_extract_string(p, '$.end')) <> '' THEN TRY_CAST(json_extract_string(p, '$.end') AS TIMESTAMPTZ) END AS TIMESTAMP) AS end_time
    FROM (SELECT *, json_extract(arr, '$[' || i || ']') AS p FROM sidx)
), listing AS (
    SELECT response_id, plan_index, arn,
           CASE WHEN contains(arn, '::') AND contains(arn, ':savingsplan/') THEN regexp_extract(arn, '::(.*?):savingsplan/', 1) END AS account_id,
           commitment, state, plan_type, payment_option, start_time, end_time
    FROM plans
)
SELECT * FROM listing
