-- ri recommendation details (DuckDB; standard report parameters)
WITH rdocs AS (
    SELECT response_id, service, page, generated_at AS response_generated_at,
           CASE WHEN json_valid(body) THEN json_extract_string(body, '$.Metadata.GenerationTimestamp') END AS gen_text,
           CASE WHEN json_valid(body) THEN json_extract(body, '$.Recommendations[0].RecommendationDetails') END AS arr
    FROM ri_recommendation_responses
), ridx AS (
    SELECT *, unnest(range(0, CASE WHEN json_type(arr) = 'ARRAY' THEN CAST(json_array_length(arr) AS BIGINT) ELSE 0 END)) AS i FROM rdocs
), ri_details AS (
    SELECT response_id, service, page, CAST(i AS INTEGER) AS detail_index, gen_text AS generated_at,
           json_extract_string(d, '$.AccountId') AS account_id,
           coalesce(json_extract_string(d, '$.InstanceDetails.ElastiCacheInstanceDetails.NodeType'), json_extract_string(d, '$.InstanceDetails.RDSInstanceDetails.InstanceType')) AS instance_type,
           coalesce(json_extract_string(d, '$.InstanceDetails.ElastiCacheInstanceDetails.ProductDescription'), json_extract_string(d, '$.InstanceDetails.RDSInstanceDetails.DatabaseEngine')) AS engine,
           TRY_CAST(trim(json_extract_string(d, '$.AverageUtilization')) AS DOUBLE) AS average_utilization,
           TRY_CAST(trim(json_extract_string(d, '$.RecommendedNumberOfInstancesToPurchase')) AS DOUBLE) AS quantity,
           TRY_CAST(trim(json_extract_string(d, '$.RecommendedNormalizedUnitsToPurchase')) AS DOUBLE) AS normalized_units,
           TRY_CAST(trim(json_extract_string(d, '$.EstimatedMonthlySavingsAmount')) AS DOUBLE) AS monthly_savings,
           TRY_CAST(trim(json_extract_string(d, '$.EstimatedBreakEvenInMonths')) AS DOUBLE) AS break_even_months, response_generated_at
    FROM (SELECT *, json_extract(arr, '$[' || i || ']') AS d FROM ridx)
)
SELECT * EXCLUDE (response_generated_at) FROM ri_details
