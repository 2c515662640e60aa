-- sp recommendation details (DuckDB; standard report parameters)
WITH docs AS (
    SELECT response_id, recommendation_type, generated_at, page,
           CASE WHEN json_valid(body) THEN json_extract(body, '$.SavingsPlansPurchaseRecommendation.SavingsPlansPurchaseRecommendationDetails') END AS arr
    FROM sp_recommendation_responses
), idx AS (
    SELECT *, unnest(range(0, CASE WHEN json_type(arr) = 'ARRAY' THEN CAST(json_array_length(arr) AS BIGINT) ELSE 0 END)) AS i FROM docs
), sp_details AS (
    SELECT response_id, recommendation_type, generated_at, page, CAST(i AS INTEGER) AS detail_index,
           json_extract_string(d, '$.AccountId') AS account_id,
           json_extract_string(d, '$.SavingsPlansDetails.InstanceFamily') AS instance_family,
           TRY_CAST(trim(json_extract_string(d, '$.HourlyCommitmentToPurchase')) AS DOUBLE) AS hourly_commitment,
           TRY_CAST(trim(json_extract_string(d, '$.EstimatedSavingsAmount')) AS DOUBLE) AS savings_amount,
           TRY_CAST(trim(json_extract_string(d, '$.EstimatedSavingsPercentage')) AS DOUBLE) AS savings_pct
    FROM (SELECT *, json_extract(arr, '$[' || i || ']') AS d FROM idx)
)
SELECT * FROM sp_details
